"""Raw CSV files for a minimal shop dataset. All rows are synthetic."""

from tests.builders import day

RUN_DATE = day("2025-09-30")

RAW_FILES = {
    "customers": """customer_id,full_name,email,signup_date,phone,region
C1,"Test, Ann",ann@example.com,2025-01-01,0001,North
C1,"Test, Ann",ann@example.com,2025-01-01,0001,North
""",
    "employees": """employee_id,full_name,email,role,team,contact_number,start_date
E1,Bo Test,bo@example.com,Data Engineer,Tech Team,0002,2020-01-01
E2,Cy Test,cy@example.com,Analyst,Tech Team,0003,2020-01-01""",
    "orders": """order_id,customer_id,order_date,status,channel,total_amount,currency
O1,C1,2025-09-01,placed,web,30.0,USD
O2,C1,2025-02-30,placed,web,5.5,
O3,C1,2025-09-02,placed,web,lots,USD
""",
    "order_items": """order_item_id,order_id,product_id,product_name,category,quantity,price_per_unit,discount
I1,O1,P1,Kettle,Kitchen,2,16.0,2.0
I2,O2,P1,Kettle,Kitchen,1,5.5,0.0
I3,O3,P1,Kettle,Kitchen,1,5.5,0.5
""",
    "payments": """payment_id,order_id,payment_date,amount,payment_method,payment_status
Y1,O1,2025-09-01,30.0,card,failed
Y2,O1,2025-09-04,30.0,card,settled
""",
}
