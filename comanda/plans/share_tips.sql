-- Tips of each day by time worked: shares rounded down, then a cent each to those who lost most.
with paid as (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1),
tips as (select cast(paid_at as date) as date, cast(sum(tip_amount) * 100 as hugeint) as cents from paid
  where status = 'completed' and tip_amount > 0 and paid_at is not null group by 1),
days as (select staff_id, starts_at, ends_at, unnest(generate_series(cast(starts_at as date), cast(ends_at as date), interval 1 day)) as day from staff_shifts where ends_at > starts_at),
parts as (select cast(day as date) as date, staff_id, cast(epoch(greatest(starts_at, cast(day as timestamptz))) as bigint) as low,
  cast(epoch(least(ends_at, cast(day + interval 1 day as timestamptz))) as bigint) as high from days),
fresh as (select date, staff_id, greatest(0, high - greatest(low, coalesce(max(high) over (partition by date, staff_id order by low, high rows between unbounded preceding and 1 preceding), low))) as s from parts),
worked as (select date, staff_id, cast(sum(s) as bigint) as seconds from fresh group by all having sum(s) > 0),
shares as (select t.date, w.staff_id, w.seconds, t.cents, t.cents * w.seconds // sum(w.seconds) over (partition by t.date) as whole,
  t.cents * w.seconds % sum(w.seconds) over (partition by t.date) as lost from tips t left join worked w using (date)),
placed as (select *, row_number() over (partition by date order by lost desc, staff_id) as place, cents - sum(whole) over (partition by date) as missing from shares)
select date, staff_id, coalesce(seconds, 0) as seconds,
  cast(cast(case when staff_id is null then cents else whole + case when place <= missing then 1 else 0 end end as decimal(20,0)) / cast(100 as decimal(5,0)) as decimal(20,2)) as tips from placed
