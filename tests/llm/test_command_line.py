from dealcast.llm import queries
from dealcast.llm.__main__ import main
from tests.comparing import assert_rows


def test_runs_named_query_and_writes_output(spark, tiny_data, output):
    main(["url_filter", "--data", tiny_data, "--output", output])
    assert_rows(
        spark.read.parquet(output), queries.url_filter(spark, tiny_data).collect()
    )
