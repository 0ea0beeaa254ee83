-- Every dining table.
select * from dining_tables
