-- Each supplier credit, how much of it payments (oldest credits first) leave open on 31 December 2024, and its age.
with lines as (
  select l.account_object_name as supplier, l.posted_date as day, coalesce(l.credit_amount, 0) as c, coalesce(l.debit_amount, 0) as d
  from (select unnest(data_details) as l from journal_docs)
  where l.account_number like '331%' and l.account_object_name is not null and l.posted_date <= date '2024-12-31'),
credits as (
  select supplier, day, amount, row_number() over (partition by supplier order by day, amount) as n
  from (select supplier, day, c as amount from lines where c > 0 union all select supplier, day, -d from lines where d < 0)),
paid as (select supplier, sum(greatest(d, 0) + greatest(-c, 0)) as paid from lines group by supplier),
still as (
  select c.supplier, c.day, least(amount, greatest(0, sum(amount) over (partition by c.supplier order by n) - paid)) as rest,
         date '2024-12-31' - c.day as age
  from credits c join paid using (supplier))
select p.supplier,
       (coalesce((select sum(amount) from credits c where c.supplier = p.supplier), 0) - paid)::decimal(20,4) as balance,
       coalesce(sum(rest) filter (age <= 30), 0)::decimal(20,4) as days_0_30,
       coalesce(sum(rest) filter (age between 31 and 60), 0)::decimal(20,4) as days_31_60,
       coalesce(sum(rest) filter (age between 61 and 90), 0)::decimal(20,4) as days_61_90,
       coalesce(sum(rest) filter (age > 90), 0)::decimal(20,4) as days_over_90,
       min(s.day) filter (rest > 0) as oldest_open_date
from paid p left join still s using (supplier) group by p.supplier, paid
