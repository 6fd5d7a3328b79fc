-- Calendar days from the earliest to the latest local order date; local time is UTC+7 all year.
with order_days as (
    select cast(created_at + interval 7 hour as date) as d from shop_orders
    union all
    select cast(creation + interval 7 hour as date) as d from erp_orders
), span as (
    select min(d) as lo, max(d) as hi from order_days
), days as (
    select cast(unnest(generate_series(cast(lo as timestamp), cast(hi as timestamp), interval 1 day)) as date) as d
    from span where lo is not null
)
select d as date, year(d) as year, quarter(d) as quarter, month(d) as month, day(d) as day_of_month,
       isodow(d) as iso_weekday, weekofyear(d) as iso_week, dayname(d) as day_name, monthname(d) as month_name,
       year(d) * 100 + month(d) as year_month, isodow(d) >= 6 as is_weekend, d = last_day(d) as is_month_end
from days
