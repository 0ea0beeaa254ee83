-- Money taken for each day's orders as known when the day ended and as known now.
with dates as (select id as order_id, cast(created_at as date) as date from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1),
versions as (select distinct p.id, p.updated_at, p.status, p.amount_paid, d.date from pos_payments p left join dates d using (order_id)),
asked as (select distinct id, date as day from versions where date is not null),
then_rows as (select a.id, a.day, v.* exclude (id) from asked a join versions v using (id) where v.updated_at < a.day + 1 qualify row_number() over (partition by a.id, a.day order by v.updated_at desc) = 1),
now_rows as (select a.id, a.day, v.* exclude (id) from asked a join versions v using (id) qualify row_number() over (partition by a.id, a.day order by v.updated_at desc) = 1),
both_rows as (
  select a.day, t.amount_paid as was, n.amount_paid as now_is from asked a
  left join then_rows t on t.id = a.id and t.day = a.day and t.status = 'completed' and t.date = a.day
  left join now_rows n on n.id = a.id and n.day = a.day and n.status = 'completed' and n.date = a.day)
select day as date, count(was) as reported_count, cast(coalesce(sum(was), 0) as decimal(20,2)) as reported_revenue,
  count(now_is) as current_count, cast(coalesce(sum(now_is), 0) as decimal(20,2)) as current_revenue,
  cast(coalesce(sum(now_is) filter (was is null), 0) as decimal(20,2)) as added,
  cast(coalesce(sum(was) filter (now_is is null), 0) as decimal(20,2)) as removed,
  cast(coalesce(sum(now_is - was), 0) as decimal(20,2)) as corrected
from both_rows where was is not null or now_is is not null group by day
