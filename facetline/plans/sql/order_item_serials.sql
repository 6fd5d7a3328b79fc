-- Serial numbers of the items of current ERP orders, one row each.
select * from (select name as erp_order_id, i.name as item_id, unnest(string_split(i.serial_numbers, chr(10))) as serial_number
               from (select name, unnest(items) as i from erp)) where serial_number <> ''
