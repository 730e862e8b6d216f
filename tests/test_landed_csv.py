import math

from riverbed.plans.landed_csv import run_landed_csv


def test_files_are_judged_by_their_own_header(spark, tmp_path):
    # Made-up files: good ones, and one for each reason to reject a file.
    sales = {"good": 'id_vente,ville,produit,prix,quantite\n1,"Tu""nis,\nNord", p ,2.5,2\n2,,q,1,3\n',
             "quoted": '"id_vente",ville,produit,prix,quantite\n3,,q,1,1\n', "empty": "",
             "marked": "\ufeffid_vente,ville,produit,prix,quantite\n4,Sfax,q,1,1\n",
             "order": "ville,id_vente,produit,prix,quantite\nSfax,5,q,1,1\n",
             "number": "id_vente,ville,produit,prix,quantite\n6,Sfax,q,abc,1\n"}
    students = {"good": "id_etudiant,nom,filiere,moyenne\ne1, Al ,Info ,12\ne2,Bo,Info,15\ne3,Cy,Droit,NaN\n"}
    for folder, files in (("sales", sales), ("students", students)):
        (tmp_path / folder).mkdir()
        for name, text in files.items():
            (tmp_path / folder / f"{name}.csv").write_bytes(text.encode())
    out = str(tmp_path / "out")
    got = {tuple(r)[:3]: r["value"] for r in run_landed_csv(spark, str(tmp_path / "sales"), str(tmp_path / "students"), out).collect()}
    assert math.isnan(got.pop(("etudiants", "Droit", 1)))
    assert got == {("ventes", 'Tu"nis,\nNord', 1): 5.0, ("ventes", "", 2): 4.0, ("etudiants", "Info", 2): 13.5}
    rejected = {r["path"].split("/")[-1]: r["reason"] for r in spark.read.json(f"{out}/ventes/quarantine").collect()}
    assert rejected == {"empty.csv": "empty", "marked.csv": "bad_header", "order.csv": "bad_header", "number.csv": "bad_number"}
