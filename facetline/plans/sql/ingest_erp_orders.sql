-- Current ERP sales-order document per name.
select * exclude (rn) from (
  select *, row_number() over (partition by name order by modified desc nulls last,
                               _db_updated_at desc nulls last) as rn
  from erp_orders where name is not null and modified is not null) where rn = 1
