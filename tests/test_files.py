import pytest

from backissue.sources.documents import read_documents, write_documents
from backissue.sources.files import HadoopFolder
from tests.support.tables import make_df


@pytest.fixture
def folder(spark, tmp_path):
    return HadoopFolder(spark, str(tmp_path / "an odd, name"))


def test_entries_are_listed_by_name(folder):
    names = ["a,b", "cycle=10", "cycle=9"]
    for name in names:
        folder.make(f"full/{name}")

    assert folder.names("full") == names
    assert folder.names("full/a,b") == folder.names("absent") == []


def test_create_text_does_not_overwrite_existing_file(folder):
    folder.create_text("notes/1.json", "первый")

    with pytest.raises(FileExistsError):
        folder.create_text("notes/1.json", "second")

    assert folder.read_text("notes/1.json") == "первый"


def test_documents_round_trip_byte_for_byte(spark, folder):
    bodies = {"1.json": "{}", "2.json": "две\r\nстроки\n", "3.json": "\x00 "}

    write_documents(
        make_df(spark, name=list(bodies), body=list(bodies.values())), folder.uri(".")
    )

    files = read_documents(spark, folder.uri(".")).collect()
    assert {name: content.decode() for name, content in files} == bodies


def test_write_documents_rejects_path_traversal(spark, folder):
    with pytest.raises(Exception, match="not a plain file name"):
        write_documents(
            make_df(spark, name=["../1.json"], body=["{}"]), folder.uri(".")
        )
