"""Tests for reading job inputs from CSV. All rows written here are synthetic test data."""

import pytest

from fitloom.plans.leads import logistic
from fitloom.plans.leads.rows import load_distinct_leads
from fitloom.sources.csv_files import write_csv
from fitloom.sources.tables import (
    DART_THROWS,
    FLOWERS,
    GAMES,
    INCOMES,
    JOB_TITLES,
    LEADS,
    CsvFiles,
)
from tests.support import assert_same_rows


@pytest.fixture
def csv_files(tmp_path):
    def write_files(*contents: str) -> CsvFiles:
        paths = [
            tmp_path / f"{split}.csv" for split in ("train", "test")[: len(contents)]
        ]
        for path, text in zip(paths, contents):
            path.write_text(text)
        return CsvFiles(*map(str, paths))

    return write_files


def test_na_and_empty_fields_are_null_whether_quoted_or_not(spark, csv_files):
    source = csv_files('"job_title","job_category"\n" a ""b"", c",care\nNA,\n"","NA"\n')
    titles_df = JOB_TITLES.read(spark, source)
    assert sorted(titles_df.collect()) == [
        (1, ' a "b", c', "care"),
        (2, None, None),
        (3, None, None),
    ]


def test_label_column_is_optional_in_test_split(spark, csv_files):
    *features, label = GAMES.csv_names
    header = ",".join(features)
    source = csv_files(
        f"{header},{label}\nOwls,3,TRUE,FALSE,NA,TRUE\n",
        f"{header}\nBats,9,FALSE,TRUE,TRUE\n",
    )
    assert sorted(GAMES.read(spark, source).collect()) == [
        (1, "train", "Owls", 3, True, False, None, True),
        (2, "test", "Bats", 9, False, True, True, None),
    ]


def test_columns_are_matched_by_name_and_rows_are_numbered_across_file_splits(
    spark, csv_files
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = "".join(f"setosa,x,{row_id},2,3,4\n" for row_id in range(1, 201))
    source = csv_files(
        f"Species,Note,Sepal.Length,Sepal.Width,Petal.Length,Petal.Width\n{lines}"
    )
    flowers_df = FLOWERS.read(session, source)
    assert sorted(flowers_df.collect()) == [
        (row_id, "train", row_id, 2, 3, 4, "setosa") for row_id in range(1, 201)
    ]


def test_only_requested_lead_columns_are_required(spark, csv_files):
    source = csv_files(
        "LeadID,PhoneNumber,FacebookLikes\n7,0925550100,1.2k\n7,0925550100,1.2k\n"
    )
    assert load_distinct_leads(spark, source, "area_code").collect() == [
        (7, "train", "092")
    ]
    with pytest.raises(ValueError, match="lacks the columns Sale"):
        load_distinct_leads(spark, source, "sale")


def test_type_mismatch_raises_instead_of_returning_null(spark, csv_files):
    incomes_df = INCOMES.read(
        spark, csv_files("ID,CountryID,RegionID,CityID,Income\n1,1,1,1,plenty\n")
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        incomes_df.collect()


def _export_csv_splits(df, fields, output_dir) -> CsvFiles:
    for split in ("train", "test"):
        write_csv(df.filter(df.split == split), f"{output_dir}/{split}", fields)
    return CsvFiles(f"{output_dir}/train", f"{output_dir}/test")


@pytest.mark.parametrize(
    "table", [DART_THROWS, FLOWERS, GAMES, INCOMES], ids=lambda table: table.name
)
def test_csv_and_parquet_reads_match(spark, data, tmp_path, table):
    parquet_df = table.read(spark, data)
    columns = ["split", *table.csv_names.values()]
    csv_df = table.read(
        spark, _export_csv_splits(parquet_df, table.csv_fields(), tmp_path)
    )
    assert csv_df.dtypes == parquet_df.dtypes
    assert_same_rows(
        csv_df.select(columns).toArrow(), parquet_df.select(columns).toArrow()
    )


def test_logistic_job_requires_only_five_csv_columns(spark, data, tmp_path):
    fields = {
        name: LEADS.csv_fields()[name]
        for name in ("LeadID", "CompanyName", "PhoneNumber", "Contact", "Sale")
    }
    source = _export_csv_splits(LEADS.read(spark, data), fields, tmp_path)
    assert_same_rows(
        logistic.rank_leads(spark, source).toArrow(),
        logistic.rank_leads(spark, data).toArrow(),
    )
