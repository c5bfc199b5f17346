"""The dropout model: held-out accuracy, one score per child, features by brute force."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vaxlake import jobs
from vaxlake.plans import dropout

AS_OF = dt.date(2020, 6, 30)


def _inputs(spark, d):
    return (spark.read.parquet(f"{d}/child_vaccination.parquet"),
            spark.read.parquet(f"{d}/delivery_outcome.parquet"),
            spark.read.parquet(f"{d}/vaccine_details.parquet"))


def test_held_out_accuracy(spark, sf01):
    events = dropout.due_events(*_inputs(spark, sf01), AS_OF).filter(F.col("missed").isNotNull())
    train, test = events.randomSplit([0.8, 0.2], seed=11)
    model = dropout.fit(train)
    scored = test.select("missed", model.risk().alias("risk"))
    auc = BinaryClassificationEvaluator(labelCol="missed", rawPredictionCol="risk").evaluate(scored)
    assert auc > 0.7


def test_one_score_per_child_with_an_open_dose(spark, sf001):
    got = jobs.dose_dropout_model(spark, sf001).collect()
    ids = [r.rch_id_child for r in got]
    assert len(ids) == len(set(ids)) > 0
    assert all(0.0 <= r.risk_score <= 1.0 and r.deadline >= AS_OF for r in got)


def test_history_features_against_brute_force(spark, sf001):
    vax, kids, cat = _inputs(spark, sf001)
    ev = dropout.due_events(vax, kids, cat, AS_OF).collect()
    first = {}
    for r in vax.filter(F.col("date_of_vaccination").isNotNull()).collect():
        if r.date_of_vaccination <= AS_OF:
            k = (r.rch_id_child, r.vaccine_id)
            first[k] = min(first.get(k, r.date_of_vaccination), r.date_of_vaccination)
    sched = {e.vaccine_id for e in ev}
    for e in ev[:400]:
        mine = [d for (c, v), d in first.items() if c == e.rch_id_child and v in sched]
        before = [d for d in mine if d <= e.ref_date]
        assert e.doses_before == len(before)
        if before:
            assert e.days_since_last_dose == (e.ref_date - max(before)).days
        if e.deadline < AS_OF:
            given = first.get((e.rch_id_child, e.vaccine_id))
            assert e.missed == (1.0 if given is None or given > e.deadline else 0.0)


def test_counts_known_at_the_reference_date(spark, sf001):
    import math

    vax, kids, cat = _inputs(spark, sf001)
    mothers, born = {}, {}
    for r in kids.select("rch_id_child", "rch_id_women", "dob").collect():
        mothers.setdefault(r.rch_id_child, set()).add(r.rch_id_women)
        if r.dob:
            births = born.setdefault(r.rch_id_women, {})
            births[r.rch_id_child] = min(births.get(r.rch_id_child, r.dob), r.dob)
    given = {}
    for r in vax.select("facility_id", "date_of_vaccination").dropna().collect():
        given.setdefault(r.facility_id, []).append(r.date_of_vaccination)
    for e in dropout.due_events(vax, kids, cat, AS_OF).limit(500).collect():
        assert math.isclose(e.facility_log_doses, math.log1p(sum(d <= e.ref_date for d in given.get(e.facility_id, []))))
        mother, *others = mothers[e.rch_id_child]
        if mother is not None and not others:
            assert e.mother_children == sum(d <= e.ref_date for d in born[mother].values())


def test_no_side_that_grows_is_broadcast(spark, sf01):
    plan = dropout.due_events(*_inputs(spark, sf01), AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_native_score_matches_mllib(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = [(float(i % 7), float(i % 3), float(i % 5), float((i * 7) % 11 > 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, missed double")
    feats = ("a", "b", "c")
    lr = LogisticRegression(featuresCol="f", labelCol="missed", regParam=0.01).fit(
        VectorAssembler(inputCols=list(feats), outputCol="f").transform(df)
    )
    model = dropout.RiskModel(lr.intercept, tuple(lr.coefficients), feats)
    import math

    for r in df.select(*feats, model.risk().alias("p")).collect()[:20]:
        m = lr.intercept + sum(c * r[n] for n, c in zip(feats, lr.coefficients))
        assert abs(r.p - 1 / (1 + math.exp(-m))) < 1e-12
