"""Groups of near-duplicate documents by an inverted join on MinHash signatures.

A document's set of word shingles gets a signature: for each of 32 coordinates
the smallest hash of the set.  Documents are posted under their coordinate
values.  Two sets of similarity 0.8 agree in about 26 coordinates, so pairs are
wanted that agree in at least ``MATCHES`` (12; fewer happen once in 40 million
such pairs).

* Prefix: pairs with 12 common values share one of the rarest ``m - 11`` of the
  ``m`` values that either document shares with anyone.  Only those are posted;
  values that no other document has, and documents with fewer than 12 shared
  values, are skipped.
* Skip: equal sets are one node.  The nodes of a short posting list are
  compared with each other.  A long list is a text copied many times or a very
  common passage; its nodes are compared with the list's head, the node whose
  values are most common.  Two copies that are alike, but not like the head,
  share changes to it.  So what each copy adds to the head is posted in turn,
  and copies with a common change are compared in the same way.
* Split: texts built from common sections share long lists only and are unlike
  any head.  Nodes of long lists that still hold several components are posted
  again under bands, several new coordinates that must all agree.  Bands are so
  many that a pair of similarity 0.8 shares none once in 40 million cases.
  Of each pair under a band, one end is outside the list's main component, and
  one bit of each coordinate must agree often enough.
  Nodes whose lists are long again get longer bands.  A set with too many
  shingles that no other unsettled set has is left out first, as it has no partner.
* Crowd: components that still meet under the longest bands are one crowd.  Its
  sets are dealt into blocks, and a task compares two blocks in full.  So a set
  travels once per block, not once per pair, and no pair is ever a row.

Each candidate pair that agrees in enough coordinates is confirmed on its full
sets.  Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import put, spread, with_row_id, write_once
from .repeated_spans import passes, shared_bits

COORDINATES, MATCHES = 32, 12
#: Posting lists up to this length are compared in full; longer ones have so many heads.
SHORT_LIST, HEADS = 12, 3
#: Coordinates in a band and number of bands; the longest bands only tell crowds.
BANDS, LONGEST_BANDS = ((4, 34), (8, 96)), (12, 248)
#: Sets of a crowd that make a block, in bytes; smaller crowds still get up to so many blocks of so many sets.
BLOCK_BYTES, SPREAD_BLOCKS, SPREAD_SETS = 1 << 24, 12, 64


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles.

    Words stand between ASCII white space, A-Z lower-cased; a text of fewer
    words than ``size`` is one shingle, a text without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = (out ^ hashes[i : len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return np.unique(out)


def multipliers(count: int = COORDINATES, seed: int = 7) -> np.ndarray:
    """One odd factor for each coordinate."""
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of a set for each coordinate, as 32-bit numbers."""
    smallest = np.full(len(factors), ~np.uint64(0))
    step = max(1, (1 << 18) // len(factors))
    with np.errstate(over="ignore"):
        for at in range(0, len(hashes), step):
            mixed = hashes[at : at + step, None] * factors
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
            smallest = np.minimum(smallest, mixed.min(0))
    return (smallest >> np.uint64(32)).astype(np.int64)


def signatures(size: int):
    """A pandas UDF from texts to set sizes, set keys (128-bit digests) and signatures."""

    @F.pandas_udf("n_shingles long, node binary, signature array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        from xxhash import xxh3_128_digest

        factors, rows = multipliers(), []
        for text in texts:
            hashes = shingle_hashes(text, size)
            rows.append((len(hashes), xxh3_128_digest(hashes.tobytes()), signature(hashes, factors)) if len(hashes) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "node", "signature"])

    return sign


def bands(size: int, count: int):
    """A pandas UDF from packed sets to one value for each band of ``size`` coordinates.

    Also gives ``bits``, the lowest bit of each coordinate in words of 64 (a last word that is not full is left out).
    """

    @F.pandas_udf("bands array<long>, bits array<long>")
    def band(sets: pd.Series) -> pd.DataFrame:
        factors, mixers = multipliers(size * count, 100 + size), multipliers(size, 200 + size)
        own = np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out = []
        for packed in sets:
            values = signature(np.frombuffer(packed, np.uint64), factors).astype(np.uint64)
            bits = np.packbits((values[: len(values) // 64 * 64] & np.uint64(1)).astype(np.uint8)).view(np.int64)
            with np.errstate(over="ignore"):
                out.append((((values.reshape(count, size) * mixers).sum(1, dtype=np.uint64) + own).view(np.int64), bits))
        return pd.DataFrame(out, columns=["bands", "bits"])

    return band


def compared(percent: int):
    """A pandas UDF that compares two packed sets of hashes.

    Gives whether they are similar enough, how many hashes they share, and
    what the first adds to the second where their similarity is 0.6 or more.
    """

    @F.pandas_udf("linked boolean, shared long, added array<long>")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a  # both are sorted
            both = int(common.sum())
            every = len(a) + len(b) - both
            out.append((100 * both >= percent * every, both, a[~common].view(np.int64) if 10 * both >= 6 * every else []))
        return pd.DataFrame(out, columns=["linked", "shared", "added"])

    return compare


def matches(left: Column, right: Column) -> Column:
    """In how many coordinates two signatures agree."""
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))


def differing(words: int, percent: int) -> tuple[Column, int]:
    """In how many of their bits two sets differ, and the most for sets of that similarity.

    A bit differs with half the odds of its coordinate; the bound is six deviations above the mean.
    """
    odds, count = (100 - percent) / 200, 64 * words
    found = reduce(Column.__add__, [F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("head_bits")[i])) for i in range(words)])
    return found, int(odds * count + 6 * (odds * (1 - odds) * count) ** 0.5) + 1


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the ends of links (a, b).

    Each round takes the smallest label among a node's neighbours and then
    that label's own label, so long chains halve.  Every round is a written
    table; nothing is collected but whether labels still change.
    """
    both = write_once(links.union(links.select("b", "a")).toDF("node", "other").distinct())
    labels = write_once(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")))
    while True:
        near = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        stepped = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        moved = stepped.join(labels.toDF("next", "jump"), "next").select("node", "component", F.least("next", "jump").alias("next"))
        moved = write_once(moved)
        if moved.filter("next <> component").isEmpty():
            return labels
        labels = moved.select("node", F.col("next").alias("component"))


def postings(nodes: DataFrame) -> DataFrame:
    """Each node under the coordinate values of its prefix: ``value``, ``node``, ``weight``.

    ``weight`` is larger for nodes that have nothing of their own: all their
    values are shared, the rarest of them by many, and their sets are small.
    """
    value = lambda v, i: F.shiftleft(i.cast("long"), 32) + v
    values = nodes.select("node", "n_shingles", F.explode(F.transform("signature", value)).alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1")
    ranked = values.join(shared, "value").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("shared"))
    ranked = ranked.filter(F.size("shared") >= MATCHES)
    weight = F.struct(F.size("shared"), F.col("shared")[0]["times"], -F.col("n_shingles"))
    prefix = F.slice("shared", F.lit(1), F.size("shared") - (MATCHES - 1))
    return ranked.select("node", weight.alias("weight"), F.explode(prefix).alias("s")).select("s.value", "node", "weight")


def candidates(posted: DataFrame, short_list: int = SHORT_LIST, heads: int = HEADS) -> DataFrame:
    """Pairs to compare: (node, head, long) of nodes posted under the same value.

    Nodes of one component need no comparison.  Short lists give each other
    pair once; long lists give each node with the heads, which have the
    largest ``weight`` of their share of the list, unless its own is larger.
    """
    sizes = posted.groupBy("value").agg(F.count("*").alias("size")).filter("size > 1")
    rows = write_once(posted.join(sizes, "value"))
    short = rows.filter(F.col("size") <= short_list).select("value", "node", "component")
    within = short.join(short.toDF("value", "head", "other"), "value").filter("node > head AND component <> other")
    long = rows.filter(F.col("size") > short_list)
    share = F.pmod(F.xxhash64("node"), F.lit(heads))
    tops = long.groupBy("value", share).agg(F.max(F.struct("weight", "node", "component")).alias("top"))
    tops = tops.select("value", F.col("top.node").alias("head"), F.col("top.component").alias("other"), F.col("top.weight").alias("most"))
    ahead = long.join(tops, "value").filter("node <> head AND component <> other AND weight <= most")
    return within.select("node", "head", F.lit(False).alias("long")).union(ahead.select("node", "head", F.lit(True)))


def with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the component of their node; a node without links is its own."""
    return rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def divided(rows: DataFrame, longer_than: int) -> DataFrame:
    """The values whose lists are longer than that and hold several components, with their ``size``."""
    lists = rows.groupBy("value").agg(F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most"))
    return lists.filter((F.col("size") > longer_than) & (F.col("least") != F.col("most"))).select("value", "size")


def unsettled(rows: DataFrame, longer_than: int) -> DataFrame:
    """The nodes of such lists."""
    return write_once(rows.join(divided(rows, longer_than), "value", "left_semi").select("node").distinct())


def partnered(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes of ``rest`` that can have a partner there, with ``own`` and ``spare``.

    ``own`` counts the hashes that no other set of ``rest`` has, ``spare`` how many hashes
    can stand in only one of a node and its partner.  The own hashes of both do, so a node
    stays if its own and the fewest own ones of any set of like size fit its ``spare``.
    The filter of shared hashes has a fixed size; a crowded one keeps more nodes and loses none.
    """

    @F.pandas_udf("array<long>")
    def hashes(packed: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(p, np.int64) for p in packed], dtype=object)

    held = write_once(sets.join(rest, "node", "left_semi"))
    bits = held.sparkSession.sparkContext.broadcast(shared_bits(held.select(F.explode(hashes("hashes")).alias("run"))))

    @F.pandas_udf("long")
    def own(packed: pd.Series) -> pd.Series:
        return pd.Series([len(p) // 8 - int(passes(np.frombuffer(p, np.uint64), bits.value).sum()) for p in packed], dtype="int64")

    size = F.octet_length("hashes") / 8
    # partners stand in the same or the next class of sizes
    classes = F.floor(F.log(size) / float(np.log(100 / percent))) if percent < 100 else size.cast("long")
    counted = write_once(held.select("node", own("hashes").alias("own"), size.cast("long").alias("size"), classes.alias("class")))
    counted = counted.withColumn("spare", F.expr(f"(size - own) * {100 - percent} div {percent}"))
    fewest = counted.groupBy("class").agg(F.min("own").alias("fewest"))
    fewest = fewest.select(F.explode(F.array(*[F.col("class") + i for i in (-1, 0, 1)])).alias("class"), "fewest")
    fewest = fewest.groupBy("class").agg(F.min("fewest").alias("fewest"))
    return write_once(counted.join(fewest, "class").filter("own + fewest <= spare").select("node", "own", "spare"))


def banded_pairs(rows: DataFrame, sketches: DataFrame, words: int, percent: int, longest: int) -> DataFrame:
    """Pairs of different components under one band that can be alike; lists over ``longest`` are left out.

    Their own hashes (see ``partnered``) fit what both can spare, and few of their ``bits`` differ.
    One end of each pair is outside the list's main component, so its nodes never meet each other.
    """
    lists = rows.groupBy("value", "component").agg(F.count("*").alias("nodes")).groupBy("value").agg(
        F.sum("nodes").alias("size"), F.count("*").alias("parts"), F.max(F.struct("nodes", "component"))["component"].alias("main"))
    lists = lists.filter(f"parts > 1 AND size <= {longest}").select("value", "main")
    listed = write_once(rows.join(lists, "value").join(sketches, "node").select("value", "node", "component", "own", "spare", "bits", "main"))
    others = listed.drop("main").toDF("value", "head", "other", "head_own", "head_spare", "head_bits")
    found, most = differing(words, percent)
    pairs = listed.filter("component <> main").join(others, "value").filter("component <> other AND (node > head OR other = main)")
    pairs = pairs.filter("own + head_own <= least(spare, head_spare)").filter(found <= most)
    return pairs.select(F.greatest("node", "head").alias("node"), F.least("node", "head").alias("head"), F.lit(False).alias("long"))


def posted_bands(sketches: DataFrame, labels: DataFrame) -> DataFrame:
    """Each node and its component under every band."""
    return with_component(sketches.select("node", "bands"), labels).select("node", "component", F.explode("bands").alias("value"))


def crowds(rows: DataFrame) -> DataFrame:
    """``component`` and ``crowd`` for all components that meet under a value, directly or through others."""
    lists = rows.groupBy("value", "component").agg(F.count("*").alias("nodes"))
    main = F.max(F.struct("nodes", "component")).over(Window.partitionBy("value"))["component"]
    meeting = lists.select(F.col("component").alias("a"), main.alias("b")).filter("a <> b").distinct()
    return components(meeting).toDF("component", "crowd")


def linked_components(percent: int):
    """A function of two blocks of packed sets that gives links between their components.

    Components that a link joins count as one from then on, so there are fewer links than components.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        nodes, sets = rows["node"].tolist(), [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
        parts, split = pd.factorize(rows["component"])[0], int((rows["block"] == rows["low"]).sum())
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        hashes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        held, found = np.zeros(len(hashes), np.uint8), []
        for i in np.flatnonzero(parts != np.bincount(parts).argmax()):  # the main component's sets never meet each other
            first, last = (split, len(sets)) if i < split < len(sets) else (0, split)
            if first == last:
                continue
            own = hashes[starts[i] : starts[i + 1]]
            held[own] = 1
            both = np.add.reduceat(held[hashes[starts[first] : starts[last]]], starts[first:last] - starts[first], dtype=np.int64)
            held[own] = 0
            for j in first + np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[first:last] - both)):
                if parts[i] != parts[j]:
                    found.append(sorted((nodes[i], nodes[j])))
                    parts[parts == parts[j]] = parts[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return link


def crowd_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of each crowd, from ``crowd``, ``node``, ``component`` and ``hashes``."""
    sizes = members.groupBy("crowd").agg(F.count("*").alias("sets"), F.sum(F.octet_length("hashes")).alias("bytes"))
    blocks = F.greatest(F.ceil(F.col("bytes") / BLOCK_BYTES), F.least(F.ceil(F.col("sets") / SPREAD_SETS), F.lit(SPREAD_BLOCKS)))
    dealt = members.join(sizes.select("crowd", blocks.alias("blocks")), "crowd").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component", "hashes")
    return write_once(met.groupBy("crowd", "low", "high").applyInPandas(linked_components(percent), "a binary, b binary"))


def agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct pairs whose signatures agree in enough coordinates."""
    signed = nodes.select("node", "signature")
    return (pairs.groupBy("node", "head").agg(F.max("long").alias("long"))
            .join(signed, "node").join(signed.toDF("head", "head_signature"), "head")
            .filter(matches(F.col("signature"), F.col("head_signature")) >= MATCHES).select("node", "head", "long"))


def confirm(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs compared on their full sets."""
    full = near.join(sets.toDF("node", "hashes"), "node").join(sets.toDF("head", "head_hashes"), "head")
    full = spread(full.select("node", "head", "long", "hashes", "head_hashes"), "_compared", compared(percent)("hashes", "head_hashes"))
    return write_once(full.select("node", "head", "linked", "shared", F.when(F.col("long"), F.col("added")).alias("added")))


def changes(confirmed: DataFrame) -> DataFrame:
    """Each copy under the hashes it adds to heads of long lists; copies with few changes weigh more."""
    rows = confirmed.filter("size(added) > 0").select("node", (-F.size("added")).alias("weight"), F.explode("added").alias("value"))
    return rows.groupBy("node", "value").agg(F.max("weight").alias("weight"))


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle`` words running have
    100 * common >= ``percent`` * all; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the documents with that id.  A document
    without words is linked with nothing.  Equal texts with one id are all
    kept; NULL ids count as smaller than others.  Existing columns of those
    names are replaced.
    """
    identity, column = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    sign = signatures(shingle)
    signed = write_once(spread(docs.select(identity.alias("id"), column.alias("text")), "_signed", sign("text"))
                        .select("id", F.xxhash64("text").alias("text_key"), "n_shingles", "node", "signature"))
    nodes = signed.filter("node IS NOT NULL").groupBy("node").agg(F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"), F.min(F.struct("id")).alias("least"))
    nodes = write_once(nodes)
    posted = write_once(postings(nodes))

    members = posted.select("node").distinct()
    rows = signed.join(members, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
    packed = _packed_sets(shingle)
    wanted = docs.select(column.alias("text")).join(rows.withColumnRenamed("text_key", "key"), F.xxhash64("text") == F.col("key"), "left_semi")
    sets = write_once(wanted.distinct().select(packed("text").alias("p")).select("p.node", "p.hashes").dropDuplicates(["node"]))

    first = confirm(agreeing(candidates(posted.withColumn("component", F.col("node"))), nodes), sets, percent)
    link = lambda confirmed: confirmed.filter("linked").select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b"))
    labels = components(link(first))

    changed = with_component(changes(first), labels)
    again = candidates(write_once(changed), 3 * SHORT_LIST, 2 * HEADS)
    second = confirm(agreeing(again.join(first.select("node", "head"), ["node", "head"], "left_anti"), nodes), sets, percent)
    links = link(first).union(link(second))
    if not second.filter("linked").isEmpty():
        labels = components(links)

    rest = unsettled(with_component(posted, labels), SHORT_LIST)
    for size, count in BANDS:
        if rest.isEmpty() or (rest := partnered(rest, sets, percent)).isEmpty():
            break
        sketches = write_once(spread(sets.join(rest, "node"), "_banded", bands(size, count)("hashes")).drop("hashes"))
        near = banded_pairs(posted_bands(sketches, labels), sketches, size * count // 64, percent, SHORT_LIST).distinct()
        found = confirm(near, sets, percent)
        if not found.filter("linked").isEmpty():
            links = links.union(link(found))
            labels = components(links)
        rest = unsettled(posted_bands(sketches, labels), SHORT_LIST)
    if not rest.isEmpty() and not (rest := partnered(rest, sets, percent)).isEmpty():
        sketches = write_once(spread(sets.join(rest, "node"), "_banded", bands(*LONGEST_BANDS)("hashes")).select("node", "bands"))
        meeting = crowds(posted_bands(sketches, labels))
        found = crowd_links(with_component(sets.join(rest, "node", "left_semi"), labels).join(meeting, "component"), percent)
        if not found.isEmpty():
            labels = components(links.union(found))

    named = nodes.join(labels, "node").groupBy("component").agg(F.min("least").alias("smallest"))
    groups = nodes.join(labels, "node", "left").join(named, "component", "left").select("node", F.coalesce("smallest", "least").alias("smallest"))
    ids = signed.select("id", "text_key", "n_shingles", "node").distinct().join(groups, "node", "left")
    ids = ids.select("id", "text_key", "n_shingles", F.coalesce("smallest", F.struct("id")).alias("smallest"))
    return _attach(docs, ids, identity, column)


def _packed_sets(shingle: int):
    @F.pandas_udf("node binary, hashes binary")
    def pack(texts: pd.Series) -> pd.DataFrame:
        from xxhash import xxh3_128_digest

        packed = [shingle_hashes(t, shingle).tobytes() for t in texts]
        return pd.DataFrame({"node": [xxh3_128_digest(p) for p in packed], "hashes": packed})

    return pack


def _attach(docs: DataFrame, ids: DataFrame, identity: Column, column: Column) -> DataFrame:
    """The results joined to the rows of ``docs`` by id and text."""
    held = with_row_id(docs)
    found = ids.select(F.struct("id", "text_key").alias(held), F.struct("n_shingles", "smallest").alias(held + "found"))
    joined = docs.withColumn(held, F.struct(identity.alias("id"), F.xxhash64(column).alias("text_key"))).join(found, held)
    result = F.col(held + "found")
    smallest = result["smallest"]["id"]
    out = put(joined, n_shingles=result["n_shingles"], component_id=smallest, kept=identity.eqNullSafe(smallest))
    return out.drop(held, held + "found")
