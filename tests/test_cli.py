import pytest

from kerbside import cli
from tests.support.archives import delivery, write_deliveries
from tests.support.feeds import write_feed


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_queries()) <= set(capsys.readouterr().out.split())
