import json

from hemline.llm.__main__ import main
from hemline.llm.queries import read_table


def test_runs_query_by_name_and_writes_result(spark, odd_corpus, tmp_path, capsys):
    main(["document_secrets", f"--tables={odd_corpus}", f"--output={tmp_path}"], spark)
    summary = json.loads(capsys.readouterr().out)
    document_count = read_table(spark, odd_corpus, "documents").count()
    assert (
        spark.read.parquet(summary["table"]).count()
        == summary["rows"]
        == document_count
    )
