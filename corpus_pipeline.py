"""Turn raw documents into token files: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the session, the previous stage's output and the input directory. Stages process full texts of any
length, pass other columns through regardless of their names, and return an empty result for empty input. Filtering and
mixing are applied without shuffling the texts, which are shuffled only once, into token stream order.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from playmix.llm import jobs
from playmix.llm.corpus import read_corpus
from playmix.llm.decontamination import drop_contaminated
from playmix.llm.mixing import measure_documents, repeat_documents
from playmix.llm.quality import filter_by_quality
from playmix.llm.simhash import drop_near_duplicates
from playmix.sources.commits import OutputFolder
from playmix.sources.files import glob, literal, qualify_path, touch
from playmix.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the compression classifier accepts.

    Only the text is scored, so duplicate rows get the same result and null ids are allowed. Null text scores as empty.
    """
    return filter_by_quality(
        docs,
        jobs.fit_quality_classifier(docs, read_corpus(spark, sf_dir, "labels")),
        jobs.QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts form one group. Rows tied for the smallest id and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark reaches the contamination threshold.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), jobs.CONTAMINATION_RULE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per time it is sampled, keeping its id.

    Null is treated as a regular source. Null and empty texts have size zero. Rows with the same id and source are
    repeated the same number of times.
    """
    return repeat_documents(docs, jobs.build_sampling_plan(measure_documents(docs)))


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    folder: str | None = None,
    seed: int = jobs.SHUFFLE_SEED,
) -> DataFrame:
    """Write token files to ``folder`` and return each document's position, length and checksum.

    Every row, including duplicates and rows with a null id, is shuffled to its own position based on ``seed``, which
    spreads out copies of a document. A null or empty text is encoded as just the end-of-document token.
    """
    return jobs.export_tokens(docs, folder, seed=seed)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    seed: int = jobs.SHUFFLE_SEED,
) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's result.

    Each result is written to ``output_dir`` as a Parquet table named after its stage, and token files go to the
    ``tokens`` subdirectory. Outputs become visible only once complete, so an interrupted run resumes after the last
    completed stage. Raises ``ValueError`` if ``output_dir`` was initialized with a different input directory or seed.
    """
    output = OutputFolder(spark, output_dir or new_scratch_path(spark, "pipeline"))
    _claim_output_dir(output, f"{qualify_path(spark, sf_dir)} {seed}")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.recover(name):
            with output.commit() as commit:
                options = (
                    {"folder": commit.stage("tokens"), "seed": seed}
                    if stage is tokenize
                    else {}
                )
                stage(spark, docs, sf_dir, **options).write.parquet(commit.stage(name))
        docs = output.read(name, spark.read.format("parquet"))
    return docs


def _claim_output_dir(output: OutputFolder, run_args: str) -> None:
    args_hash = hashlib.sha256(run_args.encode()).hexdigest()
    marker_dir = f"{output.root}/_arguments"
    if any(
        not path.endswith(args_hash)
        for path in glob(output.spark, f"{literal(marker_dir)}/*")
    ):
        raise ValueError(
            f"The run in {output.root} was begun with another input folder or seed."
        )
    touch(output.spark, f"{marker_dir}/{args_hash}")
