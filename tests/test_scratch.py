from pathlib import Path
from urllib.parse import urlparse

from tallypath.runtime.lineage import (
    cut,
    materialize,
    materialize_with_cleanup,
    release,
    get_checkpoint_folder,
)


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    input_df = materialize(spark.range(10))
    paths_before = set(checkpoint_dir.iterdir())

    def build_intermediate():
        release(cut(input_df))
        return cut(materialize(input_df.filter("id < 8")).filter("id < 6"))

    result_df = materialize_with_cleanup(
        lambda: materialize_with_cleanup(build_intermediate).filter("id < 3")
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert result_df.count() == 3 and input_df.count() == 10
    release(result_df)
    assert not set(checkpoint_dir.iterdir()) - paths_before
