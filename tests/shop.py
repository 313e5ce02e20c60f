"""A small synthetic shop dataset with hand-computed expected mart rows."""

from datetime import date
from decimal import Decimal
from pathlib import Path

CUSTOMERS_CSV = '''\
customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01037,sao paulo,SP
c2,u1,01037,sao paulo,SP
c3,u1,20040,rio de janeiro,RJ
c4,u2,13450,santa barbara d'oeste,SP
c5,u3,70040,"brasília, ""asa sul""",DF
c6,,30110,NA,MG
c7,,30110,belo horizonte,MG
c8,u4,80010,curitiba,PR
'''

ORDERS_CSV = """\
order_id,customer_id,order_status,order_purchase_timestamp
o01,c2,delivered,2017-01-31 23:59:59
o02,c1,delivered,2017-01-31 08:00:00
o03,c3,delivered,2017-03-02 10:00:00
o04,c4,canceled,2017-01-05 09:00:00
o05,c4,delivered,2017-02-10 12:00:00
o06,c4,delivered,2017-02-10 12:00:00
o07,c5,,2017-02-11 12:00:00
o08,c5,delivered,2017-01-15 00:30:00
o09,c5,delivered,
o10,c9,delivered,2017-10-15 00:30:00
o11,c6,delivered,2017-04-01 10:00:00
o12,c7,delivered,2017-04-04 10:00:00
o13,c8,shipped,2017-03-02 11:00:00
"""

PAYMENTS_CSV = """\
order_id,payment_sequential,payment_type,payment_installments,payment_value
o01,1,credit_card,3,100.10
o02,1,voucher,1,20.00
o02,2,voucher,1,20.00
o03,1,boleto,1,1.005
o04,1,credit_card,1,500.00
o05,1,debit_card,1,35.50
o07,1,boleto,1,70.00
o08,1,voucher,1,
o09,1,boleto,1,9.99
o10,1,credit_card,2,60.00
o13,1,boleto,1,15.00
o99,1,boleto,1,5.00
"""

EXPECTED_DAILY_REVENUE = [
    (date(2017, 1, 15), None),
    (date(2017, 1, 31), Decimal("140.10")),
    (date(2017, 2, 10), Decimal("35.50")),
    (date(2017, 3, 2), Decimal("1.01")),
    (date(2017, 10, 15), Decimal("60.00")),
    (None, Decimal("9.99")),
]

EXPECTED_CUSTOMER_RETENTION = [
    (date(2017, 1, 1), "u1", None, "o02", 1, None, date(2017, 1, 31)),
    (date(2017, 1, 1), "u1", 0, "o01", 2, date(2017, 1, 31), date(2017, 1, 31)),
    (date(2017, 1, 1), "u1", 30, "o03", 3, date(2017, 1, 31), date(2017, 3, 2)),
    (date(2017, 2, 1), "u2", None, "o05", 1, None, date(2017, 2, 10)),
    (date(2017, 2, 1), "u2", 0, "o06", 2, date(2017, 2, 10), date(2017, 2, 10)),
    (date(2017, 1, 1), "u3", None, "o08", 1, None, date(2017, 1, 15)),
    (date(2017, 1, 1), "u3", None, "o09", 2, date(2017, 1, 15), None),
    (date(2017, 4, 1), None, None, "o11", 1, None, date(2017, 4, 1)),
    (date(2017, 4, 1), None, 3, "o12", 2, date(2017, 4, 1), date(2017, 4, 4)),
]


def write_source_files(folder: Path, **overrides: str | None) -> str:
    """Write the three source CSV files. Keyword arguments override a dataset's content; None omits its file."""
    folder.mkdir()
    for name, content in {
        "customers": CUSTOMERS_CSV,
        "orders": ORDERS_CSV,
        "payments": PAYMENTS_CSV,
        **overrides,
    }.items():
        if content is not None:
            (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)
