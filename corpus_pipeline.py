"""Five-stage pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the input table directory. All stages but the last return a subset of ``docs``
with rows unchanged, including any extra columns. Null ids and duplicate rows are treated as regular
documents, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.byte_bpe import encode_texts
from tocsin.llm.decontamination import drop_contaminated
from tocsin.llm.documents import read_corpus
from tocsin.llm.exact_dedup import drop_exact_duplicates
from tocsin.llm.jaccard_join import drop_near_duplicates
from tocsin.llm.jobs import load_vocabulary
from tocsin.llm.language_id import filter_by_language, train_language_model
from tocsin.session import configure, new_scratch_path, write_intermediate
from tocsin.sources.tables import table_path
from tocsin.storage.files import Folder

_SOURCE_METADATA_FILE = "_source.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled rows; drop null, letterless or ambiguous texts."""
    configure(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row per group, with the largest id."""
    configure(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of near-duplicates.

    Two texts are connected if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain at least 80% of the five-word shingles of any ``benchmark`` item."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark", spread=False)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens)`` for each row. Null or empty text has no tokens."""
    configure(spark)
    encoded_df = encode_texts(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a table named after it to ``folder``, which defaults to a new shared scratch
    directory. Tables are published only once complete, and stages whose table exists are skipped,
    so rerunning with the same folder resumes an interrupted run. Raises ``ValueError`` if the
    folder holds results for a different input directory.
    """
    output_dir = Folder(spark, folder or new_scratch_path(spark, "corpus-pipeline"))
    source_uri = Folder(spark, sf_dir).uri()
    if not (output_dir / _SOURCE_METADATA_FILE).exists():
        output_dir.write_json(_SOURCE_METADATA_FILE, source_uri)
    if (saved_uri := output_dir.read_json(_SOURCE_METADATA_FILE)) != source_uri:
        raise ValueError(
            f"{output_dir.path} holds the results for {saved_uri}, not for {source_uri}"
        )

    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        table_dir = Folder(spark, table_path(output_dir.path, name))
        if not table_dir.exists():
            staging_dir = output_dir.draft()
            write_intermediate(stage(spark, docs, sf_dir), staging_dir.path)
            staging_dir.publish_as(table_dir)
        docs = spark.read.parquet(table_dir.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the tables of the stages"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data, args.output)
    for folder, name in [
        (args.data, "documents"),
        *((args.output, name) for name, _ in STAGES),
    ]:
        print(name, read_corpus(spark, folder, name, spread=False).count())


if __name__ == "__main__":
    main()
