from datetime import date

import pytest

from lossledger.cli import main
from tests.support import SAMPLE_TABLES, collect_multiset


def test_query_result_is_written_under_query_name_and_printed(
    spark, archive, tmp_path, capsys
):
    main(
        ["limit_links", archive(**SAMPLE_TABLES), "--k", "1", "--output", str(tmp_path)]
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/limit_links.parquet"), "kind"
    ) == {("picture",): 1, ("post",): 1}
    assert "link_final" in capsys.readouterr().out
