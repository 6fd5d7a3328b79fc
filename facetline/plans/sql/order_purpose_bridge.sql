-- Distinct purchase purposes of current ERP orders.
select distinct name || ':' || p.purchase_purpose as bridge_key, name as erp_order_id, p.purchase_purpose as purchase_purpose
from (select name, unnest(sales_order_purposes) as p from erp) where trim(p.purchase_purpose) <> ''
