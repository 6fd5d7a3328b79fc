-- Items of current ERP orders.
select name as erp_order_id, i.name as item_id, i.idx as idx, i.sku as sku, i.haravan_variant_id as haravan_variant_id, i.qty as qty,
       i.rate as rate, i.amount as amount, i.net_amount as net_amount, i.serial_numbers as serial_numbers, i.type as type
from (select name, unnest(items) as i from erp)
