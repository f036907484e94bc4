"""Small release folders built by the tests (all values made up for the tests)."""

import os
import tempfile

# A release with a padded and a bare NA, a padded number, an unknown exporter,
# a file with i and j swapped in its header, an unknown importer and product,
# a file rejected for one bad key, and files that must be ignored.
EDGE_FILES = {
    "country_codes_V1.csv": (
        "country_code,country_name,country_iso2,country_iso3\n"
        "4,Afghanistan,AF,AFG\n8,Albania,AL,ALB\n410,\"Korea, Rep.\",KR,KOR\n516,Namibia,NA,NAM\n"
    ),
    "product_codes_V1.csv": (
        "code,description\n010121,\"Horses: live, \"\"pure-bred\"\"\"\n270900,Crude oil\n851712,Telephones\n"
    ),
    "BACI_HS02_Y2020_V1.csv": (
        "t,i,j,k,v,q\n2020,4,8,010121,10.5,1.0\n2020,4,8,270900,20.0,           NA\n"
        "2020,8,4,270900,NA,3.0\n2020,516,410,851712,30.5,     2.000\n2020,999,4,851712,5.0,1.0\n"
    ),
    "BACI_HS02_Y2021_V1.csv": "t,j,i,k,v,q\n2021,4,410,851712,40.0,4.0\n2021,888,8,999999,7.0,NA\n",
    "BACI_HS02_Y2022_V1.csv": "t,i,j,k,v,q\n2022,4,8,270900,100.0,1.0\n2022,oops,8,270900,1.0,1.0\n",
    "old/BACI_HS02_Y2019_V1.csv": "t,i,j,k,v,q\n2019,4,8,270900,100.0,1.0\n",
    "notes.CSV": "topic,remark\na,b\n",
    "BACI_HS02_Y2021_V1.csv.bak": "t,i,j,k,v,q\n2021,4,8,270900,9.0,1.0\n",
}


def write_release(files=None, folder_name="BACI_HS02_V1") -> str:
    """Write ``files`` (name -> text) into a fresh folder; returns its path."""
    root = os.path.join(tempfile.mkdtemp(prefix="tradeflows-release-"), folder_name)
    for name, text in (files or EDGE_FILES).items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return root
