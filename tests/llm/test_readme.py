import re
from pathlib import Path

from foldspar import llm
from foldspar.sources.tables import read_table


def test_readme_examples_run(spark, tiny_dir, workspace):
    docs = read_table(spark, tiny_dir, "documents")
    namespace = {
        "spark": spark,
        "docs": docs,
        "workspace": workspace,
        "secret": b"made up for the test",
    }
    subset_filters = {
        "first_crawl": "doc_id < 100",
        "withdrawn": "doc_id < 10",
        "second_crawl": "doc_id >= 100",
    }
    namespace |= {
        name: docs.filter(condition) for name, condition in subset_filters.items()
    }
    namespace["benchmark"] = read_table(spark, tiny_dir, "benchmark")
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert {len(set(row.sources)) for row in namespace["sequences"].collect()} == {1}
    assert 80 < namespace["fresh"].count() < 100
    assert namespace["hits"].count() == 3 * namespace["benchmark"].count()
