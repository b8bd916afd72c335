"""A ten-line docket feed that exercises every branch of consolidation.

The names, ids and places are made up for the tests.
"""

GOLDEN_FILE = "court_calendar.01302024.csv"

GOLDEN_LINES = [
    "2024-02-01|DOE, JANE|100 MAIN ST|1A|08:00:00 AM|A100001|V1|SPEEDING|1",
    "2024-02-01|DOE, JANE|100 MAIN ST|1A|08:00:00 AM|A100001|V1|SPEEDING|1",
    "2024-02-12|DOE, JANE|100 MAIN ST|2B|01:00:00 PM|A100001|V1|SPEEDING|0",
    '2024-02-03|DOE, JANE|100 MAPLE AVE|3C|08:00:00 AM|A100002|V2|NO "TAG" LIGHT|1',
    "2024-02-01|O'NEIL-ROE, SAM|7 OAK RD|4D|08:00:00 AM|A100001|V1|SPEEDING|0",
    '2024-02-01|O\'NEIL-ROE, SAM|7 OAK RD|4D|08:00:00 AM|A100002|V2|NO "TAG" LIGHT|1',
    "2024-02-01|POE, ALEX, JR|ELM|5E|01:00:00 PM|B200001|V1|SPEEDING|1",
    "2024-02-01|POE, ALEX, JR|ELM|5E|01:00:00 PM|B200001|V3|NO LICENSE|0",
    "2024-02-01|POE, ALEX, JR|ELM|5E|01:00:00 PM|B200001V|3|KEY COLLISION|1",
    "2024-02-23|ACME TOWING|9 PINE CT|6F|08:00:00 AM|D300001|V4|PARKING|1",
]

DOE = "ea53f8cffd71c6d2d9c62ce97a319c50fd45dc24"
ROE = "1815d2aa0364157886b2bc66b41bb7d935476e7a"
POE = "e58a2c39f53819940be037e6e41ec7e8bb1d25f6"
ACME = "c41257bcc78dc5dfd537a2d06db6be2ccc9c3244"


def golden_lines(spark, extra=()):
    rows = [(GOLDEN_FILE, i + 1, line) for i, line in enumerate(list(GOLDEN_LINES) + list(extra))]
    return spark.createDataFrame(rows, "feed_file string, line_no bigint, line string")


def golden_cases(spark):
    from docketflow.operators.cases import cases_from_lines
    return cases_from_lines(golden_lines(spark)).drop("feed_file")
