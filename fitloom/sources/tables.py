"""Input tables and their schemas, read from Parquet or from train and test CSV files."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from fitloom.operators.ordering import with_position
from fitloom.sources.csv_files import read_csv
from fitloom.workspace import materialize

TRAIN, TEST = "train", "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"


@dataclass(frozen=True)
class CsvFiles:
    """A CSV source with one file or folder per train/test split. Files must have a header row."""

    train: str
    test: str | None = None
    multi_line: bool = False


# Either a folder containing NAME.parquet for each table, or the CSV files of a single table.
Source = str | CsvFiles


@dataclass(frozen=True)
class Table:
    """An input table. The first column is the primary key; ``csv_names`` maps CSV headers to column names."""

    name: str
    schema: str
    csv_names: dict[str, str] | None = None
    label: str | None = None

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def csv_fields(self) -> dict[str, StructField]:
        if self.csv_names is None:
            raise ValueError(f"{self.name} can only be read from Parquet.")
        schema = StructType.fromDDL(self.schema)
        return {header: schema[column] for header, column in self.csv_names.items()}

    def read(
        self, spark: SparkSession, source: Source, columns: list[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally selecting ``columns``. CSV files only need to contain the selected columns."""
        if isinstance(source, CsvFiles):
            return self._read_csv(
                spark, source, columns or StructType.fromDDL(self.schema).names
            )
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(source))
            .select(columns or "*")
        )

    def _read_csv(
        self, spark: SparkSession, source: CsvFiles, columns: list[str]
    ) -> DataFrame:
        fields = {
            header: field
            for header, field in self.csv_fields().items()
            if field.name in columns
        }
        splits = [(TRAIN, source.train, ()), (TEST, source.test, (self.label,))]
        split_dfs = [
            read_csv(
                spark, path, fields, optional_columns, source.multi_line
            ).withColumn("split", lit(split))
            for split, path, optional_columns in splits
            if path
        ]
        id_column = self.schema.split()[0]
        if id_column in self.csv_names.values():
            return reduce(DataFrame.unionByName, split_dfs).select(columns)
        return _union_with_row_numbers(split_dfs, id_column).select(columns)


def _union_with_row_numbers(scan_dfs: list[DataFrame], id_column: str) -> DataFrame:
    """Union file scans and add 1-based row numbers in file order."""
    sort_keys = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ]
    keyed_dfs = [
        df.withColumn("_place", struct(lit(index), *sort_keys))
        for index, df in enumerate(scan_dfs)
    ]
    return with_position(
        materialize(reduce(DataFrame.unionByName, keyed_dfs)), ["_place"], id_column
    )


_LEAD_DETAILS_SCHEMA = (
    "company_name string, type_of_business string, facebook_likes int, twitter_followers int, "
    "website string, phone_number string, contact string, sale boolean"
)

LEADS = Table(
    "leads",
    f"lead_id bigint, split string, {_LEAD_DETAILS_SCHEMA}",
    {
        "LeadID": "lead_id",
        "CompanyName": "company_name",
        "TypeOfBusiness": "type_of_business",
        "FacebookLikes": "facebook_likes",
        "TwitterFollowers": "twitter_followers",
        "Website": "website",
        "PhoneNumber": "phone_number",
        "Contact": "contact",
        "Sale": "sale",
    },
    label="sale",
)
LEAD_UPDATES = Table(
    "lead_updates",
    f"update_id bigint, lead_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {_LEAD_DETAILS_SCHEMA}",
)
LEAD_CSV_LINES = Table(
    "lead_csv_lines",
    "line_id bigint, file_name string, line_no bigint, line_text string",
)
INCOMES = Table(
    "incomes",
    "person_id bigint, split string, country_id bigint, region_id bigint, city_id bigint, income double",
    {
        "ID": "person_id",
        "CountryID": "country_id",
        "RegionID": "region_id",
        "CityID": "city_id",
        "Income": "income",
    },
    label="income",
)
JOB_TITLES = Table(
    "job_titles",
    "title_id bigint, job_title string, job_category string",
    {"job_title": "job_title", "job_category": "job_category"},
    label="job_category",
)
DART_THROWS = Table(
    "dart_throws",
    "throw_id bigint, split string, x_coord double, y_coord double, competitor string",
    {
        "ID": "throw_id",
        "XCoord": "x_coord",
        "YCoord": "y_coord",
        "Competitor": "competitor",
    },
    label="competitor",
)
FLOWERS = Table(
    "flowers",
    "flower_id bigint, split string, sepal_length double, sepal_width double, "
    "petal_length double, petal_width double, species string",
    {
        "Sepal.Length": "sepal_length",
        "Sepal.Width": "sepal_width",
        "Petal.Length": "petal_length",
        "Petal.Width": "petal_width",
        "Species": "species",
    },
    label="species",
)
GAMES = Table(
    "games",
    "game_id bigint, split string, opponent string, opp_rank int, at_home boolean, "
    "expert1_pred_win boolean, expert2_pred_win boolean, won boolean",
    {
        "Opponent": "opponent",
        "OppRk": "opp_rank",
        "SaintsAtHome": "at_home",
        "Expert1PredWin": "expert1_pred_win",
        "Expert2PredWin": "expert2_pred_win",
        "SaintsWon": "won",
    },
    label="won",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")
