"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage writes its output as Parquet for the next stage to read. Rerun an interrupted job
with the same output directory to resume after the last completed stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm import decontaminate, queries, toxicity
from tillmart.llm.jaccard import JaccardJoin
from tillmart.session import build_session
from tillmart.storage import Folder
from tillmart.workspace import resolve_output_dir, staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).one_per_class()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a ``benchmark`` item."""
    item_ngrams = decontaminate.build_item_ngrams(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontaminate.drop_contaminated(docs, item_ngrams)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces, with their token IDs, into 2,048-token sequences."""
    return queries.packed_pieces(docs)


# Documents with null or empty text pass all filters and are packed as a single EOS token. Duplicate
# rows are removed, extra columns pass through until packing, and empty input yields empty output.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    output_root = Folder(spark, resolve_output_dir(spark, output_dir))
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        if not (stage_dir := output_root.child(stage_name)).exists():
            temp_dir = output_root.child(f"_{stage_name}-{uuid.uuid4().hex}")
            with staging_scope():
                transform(spark, docs, sf_dir).write.parquet(temp_dir.path)
            if not temp_dir.rename(stage_dir):
                raise OSError(f"could not publish {stage_dir.path}")
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets one Parquet table per stage")
    options = parser.parse_args()
    run(build_session(), options.tables_dir, options.output_dir)
