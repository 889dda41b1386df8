"""Published declared edges that follow change batches equal a full run over the new tables."""

import random

from pyspark.sql import functions as F

from edgewise.operators.edges import declared_edges
from edgewise.plans.declared import publish_declared_edges, read_declared_edges, update_declared_edges
from helpers import dep, deps_df, rows_of, stage, stages_df


def random_dependency(rng):
    return dep(
        rng.choice([None, "PRD_INT"]), rng.choice([None, "S"]), rng.choice(["I", "J", None, "X_SI_STO1"]),
        rng.choice(["INTEGRATION", "TABLE"]), rng.choice(["PRD_RAW", " PRD_RAW", "DEV"]), "S", rng.choice("ABC"), "STAGE",
    )


def random_stage(rng):
    return stage(rng.choice(["PRD_RAW", "PRD_PDT ", "DEV"]), rng.choice("ST"), rng.choice(["A", "B", None]), rng.choice(["u", None]))


def change(rng, rows, make, delete):
    gone = [rows.pop(rng.randrange(len(rows))) for _ in range(min(delete, len(rows)))]
    new = [make(rng) for _ in range(rng.randrange(4))]
    rows += new
    return new, gone


def batch(frame, spark, changes):
    new, gone = changes
    return frame(spark, new).withColumn("change", F.lit("inserted")).unionByName(
        frame(spark, gone).withColumn("change", F.lit("deleted"))
    )


def test_batches_lead_to_the_edges_of_a_full_run(spark, scratch):
    rng = random.Random(3)
    deps = [random_dependency(rng) for _ in range(14)]
    stages = [random_stage(rng) for _ in range(4)]
    table = f"{scratch}/edges"

    def full():
        return rows_of(declared_edges(deps_df(spark, deps), stages_df(spark, stages)))

    before = full()
    assert rows_of(publish_declared_edges(deps_df(spark, deps), stages_df(spark, stages), table)) == before
    for number in range(1, 5):
        # The third batch deletes every stage.
        changed_deps = change(rng, deps, random_dependency, 3)
        changed_stages = change(rng, stages, random_stage, len(stages) if number == 3 else 2)
        if number == 3:
            del stages[:]
            changed_stages = ([], changed_stages[1])
        batches = batch(deps_df, spark, changed_deps), batch(stages_df, spark, changed_stages)
        after = full()
        want = [(*e, "added") for e in after if e not in before] + [(*e, "removed") for e in before if e not in after]
        for _ in range(2 if number == 2 else 1):
            assert rows_of(update_declared_edges(*batches, table, number)) == sorted(want, key=repr)
            assert rows_of(read_declared_edges(spark, table)) == after
        before = after


def test_a_second_copy_keeps_the_edge(spark, scratch):
    one = dep("PRD_RAW", "S", "T", "TABLE", "PRD_RAW", "S", "V", "VIEW")
    stages = stages_df(spark, [stage("PRD_RAW", "S", "A", "u")])
    publish_declared_edges(deps_df(spark, [one, one]), stages, scratch)
    gone = deps_df(spark, [one]).withColumn("change", F.lit("deleted"))
    none = stages.limit(0).withColumn("change", F.lit("deleted"))
    assert update_declared_edges(gone, none, scratch, 1).isEmpty()
    assert [r.change for r in update_declared_edges(gone, none, scratch, 2).collect()] == ["removed"]
