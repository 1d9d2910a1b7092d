"""The hand-worked case: twelve made-up sale lines covering the summary rules."""

import csv
import io

LINES_CSV = '''store_name,category_name,item_description,bottle_volume_ml,vendor_number,state_bottle_cost,state_bottle_retail,sale_dollars,bottles_sold,note
North,Vodka,Clear,750,260,10.00,15.00,180.00,12,plain line
North,Vodka,Clear,750,260.0,10.00,15.00,-30.00,-2,fractional id and negative line
North,Vodka,Clear,750,260,11.00,16.50,16.50,1,price change
North,Vodka,Clear,1000,260,10.00,15.00,45.00,3,other size
North,Vodka,Clear,1000,260,10.00,15.00,45.00,3,duplicate
"South, Inc",Rum,Dark,,35,4.00,6.00,12.00,2,no volume
"South, Inc",Rum,,500,35,4.00,6.00,18.00,3,no name
East,,Gold,375.9,n/a,1.005,2.00,2.00,1.9,truncation and half cent
West,Gin,Dry,700,7,5.00,7.50,$15.00,2,junk amount
West,Gin,Dry,700,7,5.00,7.50,7.50,1,margin is not sales minus cost
West,Gin,Sloe,700,7,,9.00,9.00,1,NULL total sorts last
north,Vodka,Clear,750,260,10.00,15.00,8.00,1,case and negative margin
'''

SUMMARY = [
    ("North", "Clear 750ml", 260, 10.0, 15.0, "Vodka", 210.0, 14, 140.0, 70.0),
    ("North", "Clear 1000ml", 260, 10.0, 15.0, "Vodka", 90.0, 6, 60.0, 30.0),
    ("South, Inc", None, 35, 4.0, 6.0, "Rum", 30.0, 5, 20.0, 10.0),
    ("North", "Clear 750ml", 260, 11.0, 16.5, "Vodka", 16.5, 1, 11.0, 5.5),
    ("West", "Dry 700ml", 7, 5.0, 7.5, "Gin", 7.5, 3, 15.0, 2.5),
    ("East", "Gold 375ml", None, 1.005, 2.0, None, 2.0, 1, 1.01, 0.99),
    ("north", "Clear 750ml", 260, 10.0, 15.0, "Vodka", 8.0, 1, 10.0, -2.0),
    ("West", "Sloe 700ml", 7, None, 9.0, "Gin", 9.0, 1, None, None),
]

TOP_RETAILERS = [("North", 316.5), ("South, Inc", 30.0), ("West", 16.5), ("north", 8.0), ("East", 2.0)]
POPULAR_CATEGORIES = [("Vodka", 22), ("Rum", 5), ("Gin", 4), (None, 1)]
LOWEST_VENDORS = [(None, 2.0), (7, 16.5), (35, 30.0), (260, 324.5)]
GRAND_TOTAL = 373.0


def rows():
    reader = csv.reader(io.StringIO(LINES_CSV))
    header = next(reader)
    out = []
    for rec in reader:
        out.append(tuple(v if v != "" else None for v in rec))
    return header, out


def frame(spark):
    header, data = rows()
    schema = ", ".join(f"{h} string" for h in header)
    return spark.createDataFrame(data, schema)
