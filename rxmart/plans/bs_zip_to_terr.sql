SELECT * FROM zip_to_terr
