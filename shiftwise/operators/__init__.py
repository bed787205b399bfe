"""DataFrame-to-DataFrame operators of the timesheet engine and its reports.

punches      validate landed files, stage typed rows, quarantine and reject rows
assignments  match employee-days to effective-dated assignments; assignment audits
bounds       first entry and last exit per employee-day, folded with stored times
shifts       roster plan, overrides and shift definitions; roster audits
measures     worked, overtime, late and early minutes; exception status; holidays
timesheet    merge computed days into the stored timesheet; upsert counts
reports      attendance and payroll reports over the stored timesheet
audits       audits of the landed punches
sessions     ordered-punch analyses: work sessions, break pairing, night shifts
joins        size-checked broadcasts
"""
