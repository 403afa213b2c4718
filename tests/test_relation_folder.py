"""Relations kept as text files in one folder."""

from collections import Counter

from batchcraft.plans.relations import relation_folder_algebra


def test_relations_told_apart_by_file_name(spark, tmp_path):
    # Made-up records; some lines are deliberately broken.
    files = {
        "Ra1.txt": "1,ann,18,60.5\n1,ann,18,60.5\n2, Bo ,,\n3,,20,1.0E10\n4,cy,x,50\n5,dee,20\n,noid,1,1.0\n\n",
        "Ra2.txt": "1,ann,18,60.5\n2, Bo ,,50.0\n3,,20,1.0E10\n99999999999999999999,big,1,1.0",
        "Rb.txt": "1,1,170.0\n1,0,\n2,,160.5\n3,1,1,1\n,1,150.0\n9,1,150.0\n",
        "notes.txt": "1,ann,18,60.5\n",
    }
    folder = tmp_path / "relations"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    rejected = str(tmp_path / "rejected")
    got = Counter(tuple(r) for r in relation_folder_algebra(spark, f"file://{folder}", rejected=f"file://{rejected}").collect())
    ann, bo, three = (1, "ann", 18, None, 60.5, None), (2, " Bo ", None, None, None, None), (3, "", 20, None, 1e10, None)
    bo2, noid = (2, " Bo ", None, None, 50.0, None), (None, "noid", 1, None, 1.0, None)
    assert got == Counter({
        **{("union", *r): 1 for r in (ann, bo, three, bo2, noid)}, **{("intersection", *r): 1 for r in (ann, three)},
        ("difference", *bo2): 1, ("join", 1, "ann", 18, 1, 60.5, 170.0): 2, ("join", 1, "ann", 18, 0, 60.5, None): 2,
        ("join", 2, " Bo ", None, 0, None, 160.5): 1})
    assert {(r.file, r.line, r.reason) for r in spark.read.parquet(rejected).collect()} == {
        ("Ra1.txt", "4,cy,x,50", "age is no int: 'x'"), ("Ra1.txt", "5,dee,20", "expected 4 fields, found 3"),
        ("Ra1.txt", "", "expected 4 fields, found 1"), ("Rb.txt", "3,1,1,1", "expected 3 fields, found 4"),
        ("Ra2.txt", "99999999999999999999,big,1,1.0", "id is no bigint: '99999999999999999999'")}
