"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir).

``tables_dir`` holds invoice_lines.parquet, invoice_files.parquet and the
stored dimensions dw_customer.parquet, dw_product.parquet and
dw_location.parquet. Jobs that write tables use a new folder under the
session's shared work folder (see ``sales_mart.session``).
"""
