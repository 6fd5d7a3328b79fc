-- Monthly share of supplier credits held by the top three suppliers, ties included.
with cur as (
  select * from (
    select *, row_number() over (partition by id order by _db_updated_at desc) as rn
    from journal_docs where id is not null) where rn = 1),
lines as (select unnest(data_details) as l from cur),
per as (
  select date_trunc('month', l.posted_date)::date as month, l.account_object_name as supplier,
         sum(l.credit_amount) as credit
  from lines
  where l.account_number like '331%' and l.account_object_name is not null
    and l.corresponding_account_number is not null and l.corresponding_account_number not like '331%'
  group by all),
ranked as (select *, rank() over (partition by month order by credit desc nulls last) as rk from per)
select month, sum(credit)::decimal(20,4) as total_credit,
       sum(credit) filter (where rk <= 3)::decimal(20,4) as top3_credit,
       case when sum(credit) <> 0
            then round(sum(credit) filter (where rk <= 3) / sum(credit), 4)::decimal(9,4) end as top3_share,
       count(*) as suppliers
from ranked group by month
