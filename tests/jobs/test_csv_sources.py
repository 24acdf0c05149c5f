"""End-to-end jobs must return the same results from CSV and Parquet, and account for every line of malformed input."""

from dataclasses import replace

import pytest

from fitloom.plans.darts.stacking import stacked_ensemble
from fitloom.plans.flowers.boosted import predict_species
from fitloom.plans.games.forest import predict_winners
from fitloom.plans.leads import forest, logistic
from fitloom.plans.leads.csv_exchange import ingest_folder
from fitloom.plans.titles.bayes import category_posteriors
from fitloom.sources.tables import LEADS
from tests.support import read


def test_ingest_folder_numbers_lines_across_splits_and_quarantines_invalid_records(
    spark, tmp_path
):
    # Synthetic input files, including deliberately malformed lines.
    header = ",".join(LEADS.csv_names)
    folder = tmp_path / "raw"
    output = tmp_path / "output"
    lines = [
        f'{line_no},"Shop, {line_no}",cafe,7,NA,,3105550100,owner,TRUE'
        for line_no in range(2, 400)
    ]
    lines[98], lines[248], lines[397] = (
        "",
        lines[248].replace(",7,", ",1.5,"),
        '399,"open quote',
    )
    folder.mkdir()
    (folder / "big_train.csv").write_text("\n".join([header, *lines]) + "\n")
    (folder / "a b+c_test.csv").write_bytes(
        f"{header.removesuffix(',Sale')}\r\n9,A,bar,,,,50455,other\r\n".encode()
    )
    (folder / "bare_train.csv").write_text(header)
    (folder / "notes.txt").write_text("no CSV")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    stats_by_file = {
        name: stats
        for name, *stats in ingest_folder(session, str(folder), str(output)).collect()
    }
    big_train_types = [
        "int",
        "string",
        "string",
        "double",
        "boolean",
        "boolean",
        "bigint",
        "string",
        "boolean",
    ]
    assert stats_by_file == {
        "big_train.csv": [395, [100, 250, 399], big_train_types],
        "a b+c_test.csv": [
            1,
            [],
            [
                "int",
                "string",
                "string",
                "boolean",
                "boolean",
                "boolean",
                "int",
                "string",
            ],
        ],
        "bare_train.csv": [0, [], ["boolean"] * 9],
    }
    train_df = read(output, "train")
    quarantine_df = read(output, "quarantine").sort_values("line_no")
    assert len(train_df) == 395 and (train_df.lead_id == train_df.line_no).all()
    assert read(output, "test").contact.tolist() == ["other"]
    assert quarantine_df.line_text.tolist() == [lines[98], lines[248], lines[397]]
    assert (len(read(output, "lines")), len(read(output, "column_types"))) == (402, 26)
