import json

import pyarrow.parquet as pq
import pytest

from jobmarket.catalog import get_all_queries
from jobmarket.cli import main
from jobmarket.streaming.outputs import result_table
from tests.builders import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


def run(capsys, command: str, *words: str, **options) -> list[str]:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([command, *words, *flags])
    return capsys.readouterr().out.splitlines()


@pytest.fixture
def landed_json(tmp_path):
    documents = [
        {"seq": 1, "id": "1", "name": "Analyst", "key_skills": [{"name": "SQL"}]},
        {
            "seq": 2,
            "id": "2",
            "salary": {"from": 500, "currency": "USD"},
            "unread": True,
        },
    ]
    folder = tmp_path / "landed" / "postings.json"
    folder.mkdir(parents=True)
    (folder / "first.json").write_text("\n".join(map(json.dumps, documents)))
    return {"landed": folder.parent, "format": "json"}


def test_end_to_end_from_landed_responses_to_charts(capsys, odd_dir, tmp_path):
    exports = tmp_path / "exports"
    warehouse = tmp_path / "warehouse"
    lines = run(capsys, "etl", landed=odd_dir, exports=exports, warehouse=warehouse)
    assert [json.loads(line)["rows_after"] for line in lines] == [1, 2, 3, 3, 3]

    charts = run(capsys, "analyze", exports=exports, hand_kept=odd_dir, output=tmp_path)
    assert "salary_ladder" in charts
    [part] = tmp_path.glob("charts/top_companies.csv/part-*")
    assert part.read_text("utf-8-sig") == 'company,n,rank\n"Quote ""Co"", Ltd",1,1\n'
    query_output = run(
        capsys, "query", "top_companies", "--data", str(warehouse), odd_dir
    )
    assert any('Quote "Co", Ltd' in line for line in query_output)


def test_views_are_materialized_and_refreshed_on_load(
    capsys, odd_dir, landed_json, tmp_path
):
    def count_view_rows() -> dict[str, int]:
        markers = sorted(tmp_path.glob("warehouse/dashboard/*/*/_SUCCESS"))
        return {
            marker.parts[-3]: pq.read_table(marker.parent).num_rows
            for marker in markers
        }

    warehouse = tmp_path / "warehouse"
    run(
        capsys, "etl", landed=odd_dir, exports=tmp_path / "exports", warehouse=warehouse
    )
    assert len(count_view_rows()) == 6 and count_view_rows()["vw_vacancies_full"] == 3
    [load_output] = run(capsys, "load", warehouse=warehouse, **landed_json)
    assert (
        count_view_rows()["vw_vacancies_full"]
        == 3 + json.loads(load_output)["vacancies"]
        > 3
    )

    [compact_output] = run(capsys, "compact", warehouse=warehouse)
    assert sum(json.loads(compact_output).values()) > 0
    date_range = {"first_day": "1990-01-01", "last_day": "1990-12-31"}
    run(capsys, "extract", warehouse=warehouse, output=tmp_path, **date_range)
    assert pq.read_table(tmp_path / "vacancies.parquet").shape == (0, 12)


def test_load_fails_on_truncated_input_file(capsys, landed_json, tmp_path):
    # The truncated record is synthetic test data.
    (landed_json["landed"] / "postings.json" / "second.json").write_text(
        '{"seq": 3, "id": "3'
    )
    with pytest.raises(Exception, match="second.json"):
        run(capsys, "load", warehouse=tmp_path / "warehouse", **landed_json)


def test_stream_command_writes_report(spark, capsys, landed_json, tmp_path):
    run(capsys, "stream", "daily-trend", job_dir=tmp_path / "job", **landed_json)
    assert collect_sorted(result_table(spark, str(tmp_path / "job")).read()) == [
        (None, 2, 0, 2)
    ]


def test_lists_all_queries_with_descriptions(capsys):
    descriptions = dict(line.split(maxsplit=1) for line in run(capsys, "queries"))
    assert list(descriptions) == list(get_all_queries())
