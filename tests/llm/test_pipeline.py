import corpus_pipeline
from pyspark.sql import functions as F

from sitelens.llm import near_duplicates, quality


def test_run_packs_what_the_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).persist()
    kept = quality.keep_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    groups = near_duplicates.near_duplicate_groups(kept).collect()
    assert found <= {r.doc_id for r in groups}
    assert len(found) > 0.9 * len({r.component_id for r in groups})
    assert len({r.component_id for r in groups if r.doc_id in found}) == len(found)
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("found"), F.max("doc_tokens").alias("expected"))
    assert whole.where("found <> expected").isEmpty()
