from unittest.mock import patch

from quarterwatt.files import Folder


def test_listing_distinguishes_files_from_directories_regardless_of_name(
    spark, tmp_path
):
    file_names = [
        "plain.gz",
        "with space, comma%20.gz",
        "line\nbreak",
        "æøå",
        "x; isDirectory=true;",
    ]
    dir_names = ["folder.gz", "y; isDirectory=false;"]
    for name in file_names:
        (tmp_path / name).touch()
    for name in dir_names:
        (tmp_path / name).mkdir()

    folder = Folder(spark, str(tmp_path))
    assert folder.file_names() == sorted(file_names)
    assert folder.names() == sorted(file_names + dir_names)
    assert (folder / "folder.gz").names() == (folder / "missing").file_names() == []


def test_listing_avoids_per_file_jvm_calls(spark, tmp_path):
    for i in range(2000):
        (tmp_path / f"{i}.gz").touch()
    folder = Folder(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        assert len(folder.file_names()) == 2000
    assert 0 < send_command_spy.call_count < 200
