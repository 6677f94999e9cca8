"""Where jobs keep their intermediate tables."""

from types import SimpleNamespace

import pytest

from tidemark.session import shared_dir


def test_runs_share_one_folder_without_a_setting():
    """A local session needs no shared folder; on a cluster one must be set."""
    unset = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(getConf=lambda: unset, master="local[2]", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    session = SimpleNamespace(conf=unset, sparkContext=context)
    assert shared_dir(session) == shared_dir(session) == context.folder
    context.master = "spark://host:7077"
    with pytest.raises(RuntimeError):
        shared_dir(session)
