"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from tickmood.llm.line_dedup import drop_duplicate_lines
from tickmood.llm.packing import pack_documents
from tickmood.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from tickmood.llm.simhash import drop_near_duplicates
from tickmood.llm.steps import eager_shuffle_cleanup
from tickmood.llm.tables import read_corpus_table, training_labels
from tickmood.llm.toxicity import drop_toxic, train_toxicity
from tickmood.llm.vocabulary import tokenizer_file
from tickmood.session import get_or_create_session
from tickmood.sources.tables import ensure_min_partitions
from tickmood.sources.warehouse import Warehouse, Write


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop documents predicted to be toxic.

    Each row is classified on its text only. Null and empty texts are kept. If no document is
    labelled toxic, all rows are kept.
    """
    return drop_toxic(
        ensure_min_partitions(docs),
        train_toxicity(docs, training_labels(spark, sf_dir)),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept,
    rows with a null id are ordered last, and duplicate rows get the same result.
    """
    # Nest the input columns in a struct so the operator's internal columns cannot overwrite them.
    input_struct = struct("*").withField("text", lit("")).alias("given")
    deduped_df = drop_duplicate_lines(docs.select("doc_id", "text", input_struct))
    is_changed = col("removed_lines") > 0
    output_struct = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("given.n_chars"))
        output_struct = output_struct.withField("n_chars", n_chars)
    filtered_df = deduped_df.where(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.select(output_struct.alias("row")).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster.

    Null, empty and blank texts form one cluster. Rows with a null id are kept, and rows that share
    an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids and their CRC.

    All rows are packed, including duplicates and rows with a null id. A null or empty text produces
    a piece containing only the end-of-document token.
    """
    pieces_df = pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output and reading it back.

    Each output is a table in the ``target`` warehouse, named after its stage. If the warehouse holds
    an interrupted run for the same directory, the pipeline resumes after the last completed stage.
    """
    warehouse = Warehouse.at(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with eager_shuffle_cleanup(spark), warehouse.drafting() as draft:
            if draft.progress.setdefault("corpus", sf_dir) != sf_dir:
                raise ValueError(
                    f"{target} holds the results for {draft.progress['corpus']}"
                )
            if not draft.has(name):
                draft.write({name: Write(stage(spark, docs, sf_dir))})
        docs = warehouse.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    run(get_or_create_session(), args.data, args.warehouse)


if __name__ == "__main__":
    main()
