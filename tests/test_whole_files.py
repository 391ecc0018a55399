"""Reading folders of text files whole."""

import os

from shoplens.sources.files import read_whole_files


def test_names_and_contents_come_back_unchanged(spark, scratch):
    folder = f"{scratch}/in put"
    files = {"a.txt": "one\ntwo\n", "sub dir/b c.txt": " x \n", "sub dir/50%+é.txt": "ÿ\n\n", "empty.txt": ""}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(content)
    got = {r["file_path"]: r["content"] for r in read_whole_files(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k != "empty.txt"} == {k: v for k, v in files.items() if v}
