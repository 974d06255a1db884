"""The standard request the packaged jobs answer.

A merchant portal asks for a handful of merchants over one calendar year; the
sector reports look at one category, one region and one month; the
recurrence report looks back from the last month of the year.  Jobs in
:mod:`tillroll.jobs` run the reports with these values; the report functions
themselves take every one of them as an argument.
"""

# Merchants of the standard portal request (the first is the busiest outlet).
MERCHANTS = ("100990017", "100000001", "100000002", "100000003", "100000004")
START = "201601"
END = "201612"
YEAR = "2016"
CATEGORY = "SUPERMARKETS"
REGION = "VALLE NUEVO"
MONTH = "201603"
ANCHOR = "201612"
HORIZONS = (1, 3, 6, 12, 24)
ALL_ANCHOR_HORIZONS = (1, 3, 6, 12)
# First and last days: a business year, a Christmas season, a single day.
PERIODS = (("2015-07-01", "2016-06-30"), ("2016-11-15", "2016-12-24"), ("2016-02-29", "2016-02-29"))


def sql_list(values) -> str:
    """A SQL IN-list body of text literals."""
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)
