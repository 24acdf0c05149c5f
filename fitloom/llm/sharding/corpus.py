"""Read and write corpora as Parquet files partitioned by shard and tracked in a manifest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitloom.llm.columns import empty_if_null
from fitloom.operators.lookup import join_lookup
from fitloom.sources import files
from fitloom.workspace import create_small_dataframe

# Documents are hashed by text into blocks, which are the unit of transfer between shards.
DEFAULT_BLOCKS = 4096

_SHARD_FILE_PATTERN = r"shard=(\d+)/[^/]+$"


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus one terminator byte."""
    return octet_length(empty_if_null(text)).cast("bigint") + 1


def hash_to_block(text: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), text), lit(num_blocks))


def file_key(path: str) -> str:
    """Return the shard directory and file name, which do not depend on the URI scheme or base path."""
    return "/".join(path.split("/")[-2:])


def write_shard_files(df: DataFrame, output_dir: str) -> list[str]:
    """Write rows partitioned by ``shard`` and return the new file paths."""
    df.write.partitionBy("shard").parquet(output_dir)
    return files.glob_paths(df.sparkSession, f"{output_dir}/shard=*/part-*")


@dataclass(frozen=True)
class ShardedCorpus:
    """The data files of all shards. They may span several base directories, as resharding leaves most in place."""

    spark: SparkSession
    schema: StructType
    paths: Sequence[str]

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        shard: Column,
        corpus_dir: str,
        num_blocks: int = DEFAULT_BLOCKS,
    ) -> "ShardedCorpus":
        """Write documents to the given shards (null maps to 0), clustered so that each block spans few files.

        Each task writes a range of blocks and so touches few shards. A heavily duplicated text spans several tasks.
        """
        assigned_df = docs_df.select(
            struct("*").dropFields("shard").alias("row"),
            coalesce(shard.cast("int"), lit(0)).alias("shard"),
            hash_to_block("text", num_blocks).alias("block"),
        )
        sort_keys = ["shard", "block", "row.doc_id"]
        clustered_df = assigned_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        paths = write_shard_files(
            clustered_df.select("row.*", "shard"), f"{corpus_dir}/files"
        )
        return cls(docs_df.sparkSession, docs_df.drop("shard").schema, paths).save(
            corpus_dir
        )

    def save(self, corpus_dir: str) -> "ShardedCorpus":
        """Write the manifest. It is written last, so an interrupted job never leaves a loadable partial corpus."""
        manifest_df = create_small_dataframe(self.spark, zip(self.paths), "path string")
        manifest_df.withMetadata("path", {"rows": self.schema.toDDL()}).write.parquet(
            f"{corpus_dir}/manifest"
        )
        return self

    @classmethod
    def load(cls, spark: SparkSession, corpus_dir: str) -> "ShardedCorpus":
        manifest_df = spark.read.parquet(f"{corpus_dir}/manifest")
        schema = StructType.fromDDL(manifest_df.schema["path"].metadata["rows"])
        return cls(spark, schema, sorted(row.path for row in manifest_df.collect()))

    def scan(self) -> DataFrame:
        """Return each document as a ``row`` struct with its ``shard``, ``file`` and ``row_index`` in that file."""
        if self.paths:
            df = (
                self.spark.read.schema(self.schema)
                .option("recursiveFileLookup", True)
                .parquet(*self.paths)
            )
            path, row_index = (
                df.metadataColumn("_metadata")[name]
                for name in ("file_path", "row_index")
            )
        else:
            df, path, row_index = (
                create_small_dataframe(self.spark, [], self.schema),
                lit(None),
                lit(0),
            )
        return df.select(
            struct("*").alias("row"),
            regexp_extract(path, _SHARD_FILE_PATTERN, 1).cast("int").alias("shard"),
            regexp_extract(path, _SHARD_FILE_PATTERN, 0).alias("file"),
            row_index.alias("row_index"),
        )

    def read(self) -> DataFrame:
        """Return documents with their ``shard`` and ``slot``, the zero-based position in the shard in file name order."""
        scanned_df = self.scan()
        running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
        offsets_df = (
            scanned_df.groupBy("shard", "file")
            .count()
            .select("file", (running_count - col("count")).alias("start"))
        )
        slot = col("start") + col("row_index")
        document = col("row").withField("shard", col("shard")).withField("slot", slot)
        return (
            join_lookup(scanned_df, offsets_df, ["file"])
            .select(document.alias("row"))
            .select("row.*")
        )
