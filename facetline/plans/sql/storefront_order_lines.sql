-- Lines of current storefront orders, numbered by line id.
select id as order_id, order_number, l.id as line_id, row_number() over (partition by id order by l.id nulls last, pos) as line_index,
       l.product_id as product_id, l.variant_id as variant_id, l.sku as sku, l.barcode as barcode, l.quantity as quantity, l.price as price,
       l.total_discount as total_discount
from (select id, order_number, unnest(line_items) as l, generate_subscripts(line_items, 1) as pos from shop)
