from types import SimpleNamespace

import pytest

from riverbed.session import checkpoint_root
from riverbed.streaming.runner import FILE_MANAGER, LOCAL_FILE_MANAGER, state_settings


def made_up_session(master):
    made = {}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: made.get("dir"),
                              setCheckpointDir=lambda path: made.update(dir=path),
                              getConf=lambda: SimpleNamespace(get=lambda key, default: default))
    return SimpleNamespace(sparkContext=context)


@pytest.mark.parametrize("master", ["local", "local[4]"])
def test_one_local_process_gets_a_folder(master):
    assert checkpoint_root(made_up_session(master))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[3,2,1024]"])
def test_several_processes_need_a_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(made_up_session(master))


@pytest.mark.parametrize("master,folder,manager", [
    ("local[4]", None, LOCAL_FILE_MANAGER), ("local-cluster[3,2,1024]", "file:/mnt/shared", LOCAL_FILE_MANAGER),
    ("yarn", "hdfs://host/shared", None)])
def test_streams_write_cheap_checkpoint_files_on_any_disk(master, folder, manager):
    session, settings = made_up_session(master), {}
    if folder:
        session.sparkContext.setCheckpointDir(folder)
    session.version = "4.1.2"
    session.conf = SimpleNamespace(get=settings.get, set=settings.__setitem__, unset=settings.pop)
    with state_settings(session):
        pass
    assert settings.get(FILE_MANAGER) == manager
