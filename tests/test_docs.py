"""The documentation lists every command and query, and its example runs."""

import re
from pathlib import Path

from tests.compare import assert_matches_sql
from tickloom.cli import build_parser
from tickloom.plans.catalog import QUERIES, sql_for

ROOT = Path(__file__).parents[1]
README = ROOT / "README.md"


def test_readme_lists_every_command():
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    assert "minute-market" in commands
    assert [
        command for command in commands if f"`{command}`" not in README.read_text()
    ] == []


def test_every_query_is_listed_with_its_summary():
    queries_doc = (ROOT / "docs" / "queries.md").read_text()
    summaries = {name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()}
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", queries_doc, re.MULTILINE))
        == summaries
    )


def test_readme_example_builds_market_table(spark, odd_dir):
    (example,) = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    namespace = {"spark": spark, "data_dir": odd_dir}
    exec(example, namespace)
    assert_matches_sql(namespace["table"], sql_for("minute_market_table"), odd_dir)
