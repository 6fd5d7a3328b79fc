-- Buyers and revenue of every month after a customer's first, per month of first orders.
, bought as (
  select customer_id, date_trunc('month', order_date)::date as month, total_price,
         date_trunc('month', min(order_date) over (partition by customer_id))::date as cohort_month
  from valid where customer_id is not null),
grid as (select cohort_month, count(distinct customer_id) as cohort_size,
                unnest(generate_series(cohort_month, (select max(month) from bought), interval 1 month))::date as month
         from bought group by cohort_month)
select g.cohort_month, date_diff('month', g.cohort_month, g.month) as months_since, cohort_size,
       count(distinct customer_id) as active_customers, count(distinct customer_id) / cohort_size as retention,
       coalesce(sum(total_price), 0) as revenue
from grid g left join bought b using (cohort_month, month) group by g.cohort_month, g.month, cohort_size
