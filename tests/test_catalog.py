"""Tests that every query in the catalog is documented in the README."""

from pathlib import Path

from footfall.plans.catalog import all_queries


def test_readme_lists_every_query_with_description():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in readme
