"""End-to-end CLI tests using synthetic inputs."""

import json
import shlex
import shutil

import pytest

from adrank.cli import build_parser
from adrank.commands import COMMANDS


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert (
        exc_info.value.code == 0
        and COMMANDS[name].__doc__[:20] in capsys.readouterr().out
    )
