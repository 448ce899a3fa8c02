"""Convert raw documents to token ids for language model training, using ``stormlake.llm.stages``."""

from pyspark.sql import DataFrame, SparkSession

from stormlake.llm import queries, stages
from stormlake.llm.workspace import open_workspace

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("line_dedup", stages.strip_boilerplate),
    ("minhash_near_dedup", stages.deduplicate_documents),
    ("benchmark_decontamination", stages.decontaminate_documents),
    ("bpe_encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with open_workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))
