import re
from importlib import resources

from tests.llm.corpora import documents, generate_text


def test_readme_example_removes_boilerplate_low_quality_text_and_duplicates(spark):
    readme = (resources.files("fitloom.llm") / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "docs": documents(
            spark, [f"{generate_text(i % 8, 60)}\nPage {i} of many" for i in range(12)]
        )
    }
    exec(example, namespace)
    texts_by_id = {row.doc_id: row.text for row in namespace["distinct"].collect()}
    assert texts_by_id == {i: generate_text(i, 60) for i in (0, 1, 3, 4, 5, 7)}
