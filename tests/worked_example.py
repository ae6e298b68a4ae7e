"""A synthetic extract small enough to verify the cleaning results by hand."""

from tests.support import parse_raw_rows

HEADERS = {
    "members": (
        "Loyalty Number,Country,Province,City,Postal Code,Gender,Education,Salary,Marital Status,"
        "Loyalty Card,CLV,Enrollment Type,Enrollment Year,Enrollment Month,Cancellation Year,"
        "Cancellation Month"
    ),
    "activity": (
        "Loyalty Number,Year,Month,Total Flights,Distance,Points Accumulated,Points Redeemed,"
        "Dollar Cost Points Redeemed"
    ),
    "calendar": "Date,Start of Year,Start of Quarter,Start of Month",
    "dictionary": "Table,Field,Description",
}

RECORDS = {
    "members": """
1,Canada,Ontario," Toronto ",A1A,Female,Bachelor,40000,Single,Blue,1000.50,Regular,2016,2,,
2,Canada,Ontario,Ottawa,A1A,Male,Bachelor,60000,Single,Blue,2000.25,Regular,2016,5,2018,3
3,Canada,Quebec,Montreal,A1A,Female,Bachelor,-5,Single,Silver,3000,Regular,2017,1,2016,12
4,Canada,Quebec,Laval,A1A,Male,College,,Single,Silver,-1,Regular,2017,6,2017,6
5,Canada,Alberta,Banff,A1A,Female,College,,Single,Gold,5000,Regular,2018,3,2018,13
2,Canada,Ontario,Kingston,A1A,Male,Bachelor,100000,Single,Silver,9,Regular,2016,5,,
6,Canada,Ontario," ",A1A,Male,Master,90000,Single,Blue,600,Regular,2015,1,,
6,Canada,Ontario,London,A1A,Male,Master,74000,Single,Blue,700,Regular,2015,1,,4
7,Canada,Ontario,Toronto,A1A,Female,Master,110000,Single,Blue,800,Regular,2015,13,,
abc,Canada,Ontario,Toronto,A1A,Male,,,Single,Blue,1,Regular,2015,1,,
,Canada,Ontario,Toronto,A1A,Male,,200000,Single,Blue,1,Regular,2015,1,,
""",
    "activity": """
1,2017,1,2,1000,100.5,0,0
1,2017,1,2,1000,100.5,0,0
1,2017,2,1,500,50,40,7.2
2,2017,1,2.5,3.5,10.125,0,0
3,2018,1,-1,-1,-1,-1,-1
3,2018,1,3,900,90,10,1.8
4,2018,1,0,0,0,5,0.9
7,2017,1,1,100,10,0,0
99,2017,1,1,100,10,0,0
99,2017,13,1,100,10,0,0
,2017,1,1,100,10,0,0
""",
    "calendar": """
2018-05-17,2018-01-01,2018-04-01,2018-05-01
2018-05-17,2017-01-01,2018-04-01,2018-05-01
2018-02-30,2018-01-01,2018-01-01,2018-02-01
2018-05-18,2018-01-01,junk,2018-05-01
""",
    "dictionary": """
Trips,Member,Member key
,Length,"Distance, in km"
,Member,Member key
People,Member,Member key
,Town,Home town
""",
}


def make_raw_tables():
    return {
        f"raw_{feed}": parse_raw_rows(f"raw_{feed}", text)
        for feed, text in RECORDS.items()
    }


def write_csv_files(output_dir, **extra_records):
    """Write the extract as one CSV file per feed, appending any extra records."""
    output_dir.mkdir(exist_ok=True)
    for feed, text in RECORDS.items():
        content = HEADERS[feed] + text + extra_records.get(feed, "")
        (output_dir / f"{feed}.csv").write_bytes(content.encode())
    return str(output_dir)
