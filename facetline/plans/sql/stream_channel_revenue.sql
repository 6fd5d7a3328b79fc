-- Uncancelled current orders and their total per local day and channel.
select (created_at + interval 7 hour)::date as order_date, source_name as sales_channel, count(*) as orders,
       sum(coalesce(total_price, 0))::decimal(20,4) as revenue
from (select * from shop_orders where id is not null
      qualify row_number() over (partition by id order by updated_at desc, _db_updated_at desc) = 1)
where cancelled_status = 'uncancelled' group by all
