import re
from pathlib import Path


def test_readme_example_runs_and_exceeds_auc_threshold(spark):
    readme = (Path(__file__).resolve().parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    customers_df = spark.range(600).selectExpr(
        "id", "id % 7 as shop", "id % 11 as visits"
    )
    customers_df = customers_df.selectExpr(
        "*", "shop = 3 or visits + hash(id) % 4 > 7 as bought"
    )
    namespace = {
        "train": customers_df.filter("id < 400"),
        "test": customers_df.filter("id >= 400"),
    }
    exec(example, namespace)
    assert (
        namespace["exact_auc"](namespace["scored"], "chance", "bought").first().auc
        > 0.85
    )
