-- One row per order across storefront and ERP.
select * exclude (net_total, total_qty) from unified
