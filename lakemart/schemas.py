"""Declared schemas of the staged and warehouse tables."""

from __future__ import annotations

DIM_DATE = "datekey int, fulldate date, day int, month int, year int"
DIM_PRODUCT = "productid bigint, name string, color string, size string, weight decimal(19,4)"
DIM_CUSTOMER = "customerid bigint, name string, title string, demographic string"
DIM_STORE = "storeid bigint, storename string"
DIM_VENDOR = "vendorid bigint, vendorname string"
DIM_EMPLOYEE = "employeeid bigint, fullname string, jobtitle string, department string"
DIM_WAREHOUSE_ZONE = "zone_id bigint, zone_name string"
DIM_SENTIMENT_CATEGORY = "sentiment_id bigint, category_name string"
DIM_COMPANY = "company_id bigint, company_name string, industry string, modified_date timestamp_ntz"

FACT_SALES = ("factid bigint, productid bigint, customerid bigint, storeid bigint, vendorid bigint, "
              "employeeid bigint, datekey int, qtyproduct int, unitprice decimal(19,4), "
              "unitpricedisc decimal(19,4), totalpenjualan decimal(38,4)")
CURRENT_ORDER_LINES = ("salesorderdetailid bigint, salesorderid bigint, productid bigint, qtyproduct int, "
                       "unitprice decimal(19,4), unitpricedisc decimal(19,4), modifieddate timestamp_ntz")
FACT_WAREHOUSE_TEMPERATURE = ("fact_temp_id bigint, datekey int, zone_id bigint, "
                              "avg_temperature_c double, avg_humidity_percent double")
FACT_SOCIAL_MEDIA_SENTIMENT = ("fact_sentiment_id bigint, datekey int, sentiment_id bigint, "
                               "tweet_count bigint, avg_sentiment_score double, "
                               "top_words_json array<struct<word:string,count:bigint>>")
FACT_FINANCIAL = ("fact_financial_id bigint, datekey int, company_id bigint, revenue bigint, "
                  "net_profit bigint, report_type string")

WAREHOUSE_DAILY_SENSOR_SUMMARY = ("date date, zone_id string, avg_temperature_c double, "
                                  "avg_humidity_percent double")
SOCIAL_MEDIA_ANALYSIS_SUMMARY = ("path string, post_no int, tweet_text string, sentiment_score double, "
                                 "sentiment_category string, "
                                 "top_words array<struct<word:string,count:bigint>>, "
                                 "top_words_json string, date_processed date, original_filename string")
FINANCIAL_REPORTS_SUMMARY = ("original_filename string, company_name string, report_year int, "
                             "report_type string, extracted_revenue bigint, extracted_net_profit bigint")

# Seed members of the sentiment dimension, with their fixed ids.
SENTIMENT_SEEDS = ((1, "Positive"), (2, "Negative"), (3, "Neutral"))

WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_store": DIM_STORE,
    "dim_vendor": DIM_VENDOR,
    "dim_employee": DIM_EMPLOYEE,
    "dim_warehouse_zone": DIM_WAREHOUSE_ZONE,
    "dim_sentiment_category": DIM_SENTIMENT_CATEGORY,
    "dim_company": DIM_COMPANY,
    "fact_sales": FACT_SALES,
    "fact_warehouse_temperature": FACT_WAREHOUSE_TEMPERATURE,
    "fact_social_media_sentiment": FACT_SOCIAL_MEDIA_SENTIMENT,
    "fact_financial": FACT_FINANCIAL,
}

STAGING_TABLES = {
    "warehouse_daily_sensor_summary": WAREHOUSE_DAILY_SENSOR_SUMMARY,
    "social_media_analysis_summary": SOCIAL_MEDIA_ANALYSIS_SUMMARY,
    "financial_reports_summary": FINANCIAL_REPORTS_SUMMARY,
}
