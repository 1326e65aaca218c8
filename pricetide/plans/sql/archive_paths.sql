-- Whether and where each delivered file is archived.
-- uses: routed_files
with stamped as (
    select *, strftime(make_timestamp(epoch_us(arrived_at)), '_%Y%m%d_%H%M%S') as stamp
    from inbox_files
)
select
    file_id,
    status in ('mapping', 'feed') as archived,
    site || '/parsed/' || stamp[2:9] || '/' || case
        when not archived then null
        when folder is not null then folder || stamp || '/' || file_name
        else regexp_replace(file_name, '(\.[^.]*)?$', stamp || '\1')
    end as archive_path
from stamped
join routed_files using (file_id)
