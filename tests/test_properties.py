"""Cross-checks with Spark ML's own encoders and split properties."""

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from paddock.operators.encoding import FAMILIES, frequency_index
from paddock.operators.splits import hash_split
from paddock.plans.build import EraBuild
from paddock.plans.eras import EARLY


def test_frequency_index_agrees_with_string_indexer(spark, sf001, workspace):
    rows = EraBuild(spark, sf001, workspace).rows(EARLY)
    ours = {(r.family, r.level): r.level_index for r in frequency_index(rows).collect()}
    for fam in FAMILIES:
        model = StringIndexer(inputCol=fam, outputCol="i", stringOrderType="frequencyDesc",
                              handleInvalid="skip").fit(rows.where(F.col(fam).isNotNull()))
        assert {(fam, lvl): i for i, lvl in enumerate(model.labels)} == \
            {k: v for k, v in ours.items() if k[0] == fam}


def test_hash_split_is_stable_disjoint_and_complete(spark, sf001, workspace):
    rows = EraBuild(spark, sf001, workspace).rows(EARLY).select("resultId")
    a = {r.resultId: r.is_test for r in hash_split(rows).collect()}
    b = {r.resultId: r.is_test for r in hash_split(rows.repartition(7, "resultId").orderBy(F.desc("resultId")))
         .collect()}
    assert a == b
    assert len(a) == rows.count()
    share = sum(a.values()) / len(a)
    assert 0.15 < share < 0.35
