import pytest

from fitloom import cli
from tests.support import read


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert (
        "leads.boosted.rank_leads" in lines and "streaming.leads.score_updates" in lines
    )
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_reads_csv_and_writes_posteriors(spark, tmp_path):
    # These titles are synthetic test data.
    csv_path = tmp_path / "titles.csv"
    csv_path.write_text(
        "job_title,job_category\nnight nurse,care\nnurse,care\ncook,food\nNight,NA\n"
    )
    cli.main(
        [
            "run",
            "titles.bayes.category_posteriors",
            "--train",
            str(csv_path),
            "--output",
            str(tmp_path),
        ]
    )
    posteriors = read(tmp_path, "posteriors").set_index(["title_id", "category"])

    # With Laplace smoothing of 1: prior * P("night" present) * P("nurse" absent) * P("cook" absent).
    care = 2 / 3 * 1 / 2 * 1 / 4 * 3 / 4
    food = 1 / 3 * 1 / 3 * 2 / 3 * 1 / 3
    assert tuple(posteriors.loc[4, "care"]) == pytest.approx((1, care / (care + food)))


def test_run_writes_result_for_job_without_output_tables(spark, data, tmp_path):
    cli.main(
        [
            "run",
            "leads.profile.overall_hit_ratio",
            "--data",
            data,
            "--output",
            str(tmp_path),
        ]
    )
    assert 0 < read(tmp_path, "result").hit_ratio.item() < 1


def test_run_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "leads.magic", "--data", "anywhere"])
    assert "unknown job" in capsys.readouterr().err


def test_saved_bayes_accuracy_matches_saved_confusion_matrix(spark, odd_data, tmp_path):
    cli.main(
        [
            "run",
            "titles.bayes.cross_validated_confusion",
            "--data",
            odd_data,
            "--output",
            str(tmp_path),
        ]
    )
    confusion = read(tmp_path, "confusion")
    num_titles = confusion.titles.sum()
    num_correct = confusion.titles[confusion.category == confusion.predicted].sum()
    assert read(tmp_path, "accuracy").values.tolist() == [
        pytest.approx([num_titles, num_correct / num_titles])
    ]
