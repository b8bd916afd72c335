"""Snapshot history, linked groups, audits, sketches and the watch model."""

import collections

import pytest
from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.operators import audit, history, likelihood
from docketflow.sources import tables
from tests.conftest import assert_matches_sql, normalized_rows

CASES = [
    ("daily_snapshot_diff", history.DAILY_SNAPSHOT_DIFF_SQL),
    ("case_date_history_merge", history.CASE_DATE_HISTORY_MERGE_SQL),
    ("citation_arrival_delay", history.CITATION_ARRIVAL_DELAY_SQL),
    ("reminder_date_changes", audit.REMINDER_DATE_CHANGES_SQL),
    ("orphan_reminders", audit.ORPHAN_REMINDERS_SQL),
    ("duplicate_subscriptions", audit.DUPLICATE_SUBSCRIPTIONS_SQL),
    ("reminder_forecast", audit.REMINDER_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, duck, root, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, sql)


def test_incremental_merge_equals_batch(spark, root, scratch):
    from docketflow.plans import history as history_plan
    lines = tables.feed_lines(spark, root)
    snapshots = history.daily_snapshots(lines).select("file_date", "id", "date", "room", "time")
    snapshots.write.parquet(f"{scratch}/snapshots")
    snapshots = spark.read.parquet(f"{scratch}/snapshots")
    days = sorted(r.file_date for r in history.landed_dates(lines).collect())
    folder = f"{scratch}/history"
    for day in days:
        today = snapshots.filter(F.col("file_date") == day)
        assert history_plan.merge_day_into(spark, folder, today, day)
        assert not history_plan.merge_day_into(spark, folder, today, day)
    got = history_plan.read_history(spark, folder)
    want = jobs.case_date_history_merge(spark, root).select(*got.columns)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_linked_groups_match_union_find(spark, root):
    got = {r.case_id: r for r in jobs.citation_linked_case_groups(spark, root).collect()}
    index = jobs.citation_index(spark, root).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_id = collections.defaultdict(list)
    for r in index:
        by_id[r.citation_id].append(r.case_id)
    for cases in by_id.values():
        for other in cases[1:]:
            a, b = find(cases[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(set)
    for case in {r.case_id for r in index}:
        groups[find(case)].add(case)
    want = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        shared = {cid for cid, cs in by_id.items() if len(cs) >= 2 and cs[0] in members}
        for m in members:
            want[m] = (min(members), len(members), len(shared))
    assert {k: (v.group_id, v.group_size, v.n_shared_ids) for k, v in got.items()} == want


def test_linked_groups_chain(spark):
    from tests.golden import golden_lines
    from docketflow.operators.cases import cases_from_lines
    from docketflow.operators.links import linked_groups
    # A chain of five made-up cases, each sharing one id with the next.
    rows = [f"2024-02-01|CHAIN{i}, A|{i} ELM ST|1|T|L{i}|V|D|1" for i in range(5)]
    rows += [f"2024-02-01|CHAIN{i + 1}, A|{i + 1} ELM ST|1|T|L{i}|W|D|1" for i in range(4)]
    cases = cases_from_lines(golden_lines(spark, rows)).drop("feed_file")
    out = linked_groups(cases).collect()
    chain = [r for r in out if r.group_size == 5]
    assert len(chain) == 5 and {r.n_shared_ids for r in chain} == {4}
    assert len({r.group_id for r in chain}) == 1
    # The golden feed's own shared id links Doe and Roe.
    assert sorted(r.group_size for r in out if r.group_size != 5) == [2, 2]


def test_approx_counts_within_tolerance(spark, root):
    msgs = spark.read.parquet(f"{root}/messages.parquet")
    exact = {r.day: r.n for r in msgs.groupBy(F.to_date("ts").alias("day"))
             .agg(F.countDistinct("phone").alias("n")).collect()}
    for r in jobs.distinct_senders_daily_approx(spark, root).collect():
        assert abs(r.n_senders - exact[r.day]) <= 0.05 * exact[r.day]
    files = jobs.distinct_citations_per_file_approx(spark, root).collect()
    from docketflow.operators.feed import docket
    exact = {r.feed_file: r for r in docket(tables.feed_lines(spark, root)).groupBy("feed_file")
             .agg(F.countDistinct("citation_id").alias("c"), F.countDistinct("defendant").alias("d"),
                  F.count(F.lit(1)).alias("n")).collect()}
    for r in files:
        e = exact[r.feed_file]
        assert abs(r.n_citation_ids - e.c) <= 0.05 * e.c and abs(r.n_defendants - e.d) <= 0.05 * e.d
        assert r.n_lines == e.n


def test_wait_quantiles(spark, root):
    from docketflow import params
    as_of = params.default_as_of(tables.feed_lines(spark, root))
    watches = jobs._watches(spark, root, as_of, 16).filter(F.col("created_at").isNotNull())
    hours = collections.defaultdict(list)
    for r in watches.select("status", "created_at").collect():
        hours[r.status].append((as_of.replace(tzinfo=None) - r.created_at).total_seconds() / 3600)
    for r in jobs.queue_wait_quantiles_approx(spark, root).collect():
        values = sorted(hours[r.status])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(v <= got for v in values)
            assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1


def test_likelihood_beats_base_rate_on_held_out_watches(spark, root):
    lines = tables.feed_lines(spark, root)
    queued = tables.queued(spark, root)
    cutoff = queued.select(F.percentile_approx("created_at", 0.5)).first()[0]
    snaps = history.daily_snapshots(lines)
    last = tables.latest_feed_date(lines)
    train = likelihood.outcomes(queued.filter(F.col("created_at") < cutoff), snaps, last)
    test = likelihood.outcomes(queued.filter(F.col("created_at") >= cutoff), snaps, last)
    rates = likelihood.fit(train)
    held = (test.join(queued.select("queued_id", "citation_id"), "queued_id")
            .withColumn("days_waiting", F.lit(0).cast("bigint")))
    scored = likelihood.score(held, rates).join(test.select("queued_id", "first_day"), "queued_id")
    rows = scored.collect()
    assert len(rows) > 20
    y = [1.0 if r.first_day <= likelihood.MAX_WAIT else 0.0 for r in rows]
    p = [r.p_found for r in rows]
    base = rates.filter(F.col("waited") == 0).select("base_rate").first()[0]
    brier = sum((a - b) ** 2 for a, b in zip(p, y)) / len(y)
    brier_base = sum((base - b) ** 2 for b in y) / len(y)
    assert brier < brier_base
    assert all(0.0 <= v <= 1.0 for v in p)


def test_likelihood_job_scores_every_waiting_watch(spark, root):
    scored = jobs.queue_found_likelihood(spark, root)
    waiting = jobs.queue_unmatched(spark, root).filter(F.col("status") == "waiting")
    assert scored.count() == waiting.count()
    assert scored.filter((F.col("p_found") < 0) | (F.col("p_found") > 1)).count() == 0
