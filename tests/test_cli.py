"""Test the CLI and rules file parsing."""

import json

import pytest

from clipkeep import cli
from clipkeep.rules import DEFAULT_RULES, Match, Rules, Selector
from clipkeep.sources.store import read_output
from tests.support import assert_rows, video, write_tables


def test_rules_from_json_merges_overrides_with_defaults():
    selector = {"rank": 1, "match": {"tag": "a"}, "landmark": {"tag": "li"}}
    overrides = {
        "urls": {"video_paths": ["/clip/"]},
        "pages": {"link_selectors": [selector]},
    }
    rules = Rules.from_json(json.dumps(overrides))
    assert rules.urls.video_paths == ("/clip/",)
    assert rules.pages.link_selectors == (Selector(1, Match("a"), Match("li")),)
    assert (rules.names, rules.urls.min_slashes) == (DEFAULT_RULES.names, 4)


@pytest.mark.parametrize(
    "overrides",
    [
        {"url": {}},
        {"urls": {"video_paths": "/clip/"}},
        {"urls": {"min_slashes": "4"}},
        {"pages": {"video_signs": [{"kind": "equal", "attr": "id", "needle": "x"}]}},
        {"pages": {"link_selectors": [{"rank": 1, "match": {}, "place": "under"}]}},
    ],
)
def test_invalid_rules_are_rejected(overrides):
    with pytest.raises(ValueError):
        Rules.from_json(json.dumps(overrides))


def test_job_runs_with_custom_rules_and_writes_result(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = write_tables(
        tmp_path, found_links=[{"url": video("abcde")}, {"url": video("abcdef")}]
    )
    (tmp_path / "rules.json").write_text('{"urls": {"min_id_length": 6}}')
    options = ["--rules", f"{tmp_path}/rules.json", "--result", f"{tmp_path}/result"]
    cli.main(["validate_links", input_dir, "--out-dir", out_dir, *options])
    result_df = read_output(spark, f"{tmp_path}/result")
    assert_rows(result_df.select("link_no", "verdict"), [(1, "rejected"), (2, "valid")])
    assert_rows(
        read_output(spark, f"{out_dir}/dropped_links").select("link_no"), [(1,)]
    )


def test_option_types_are_inferred_from_job_parameters():
    options = cli.build_parser().parse_args(
        ["similar_name_matches", "in", "--threshold", "0.7"]
    )
    assert (options.threshold, options.rules) == (0.7, DEFAULT_RULES)
