"""Inject job failures after output files are written, just before a commit or a move."""

from contextlib import contextmanager

import pytest

from tenderlens.sources import files


@contextmanager
def stop_before_commit(output):
    """Inject a failure before a commit to the folder named ``output`` and assert that the ``with`` block raises it."""
    original_create_text = files.create_text

    def failing_create_text(spark, path, text=""):
        if f"/{output}/_commits/" in path:
            raise OSError("stopped for the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "create_text", failing_create_text)
        yield


@contextmanager
def stop_before_move(folder, after=0):
    """Allow ``after`` moves into ``folder``, fail the next one and assert that the ``with`` block raises."""
    original_move = files.move
    original_move_files = files.move_files
    moved_paths = []

    def maybe_fail(new_path):
        if f"/{folder}/" in new_path:
            if len(moved_paths) == after:
                raise OSError("stopped for the test")
            moved_paths.append(new_path)

    def failing_move(spark, path, new_path):
        maybe_fail(new_path)
        original_move(spark, path, new_path)

    def failing_move_files(files_df, new_folder, levels):
        for row in files_df.collect():
            maybe_fail(f"{new_folder}/")
            original_move_files(
                files_df.filter(files_df.address == row.address), new_folder, levels
            )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "move", failing_move)
        patch.setattr(files, "move_files", failing_move_files)
        yield
