"""Test that intermediate tables are cleaned up while outputs and Spark settings are preserved."""

from pathlib import Path
from urllib.parse import urlparse

from tillhouse.llm.frames import store, working_space


def test_working_space_retains_only_persisted_outputs_on_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with working_space(spark) as persist_output:
        with working_space(spark) as persist_inner_output:
            temp_df = store(spark.range(3))
            inner_output_df = persist_inner_output(temp_df)
        assert not get_first_input_file(temp_df).exists()
        output_df = persist_output(inner_output_df)
    assert not get_first_input_file(inner_output_df).exists()
    assert output_df.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
