-- What each delivered file is, by its name or that of its folder.
with entries as (select *, ifnull(folder, file_name) as entry from inbox_files),
matched as (
    select
        file_id,
        folder,
        contains(entry, '.zip') as is_zip,
        (
            select first(idrival order by length(namerival) desc, idrival)
            from competitors
            where lower(entry) glob lower('TSK_' || namerival || '*')
        ) as idrival,
        (
            select first([mask, lower(layout)] order by length(mask) desc, mask, lower(layout))
            from feed_formats
            where layout is not null
                and lower(entry) glob lower(if(contains(mask, '*'), mask, '*' || mask || '*'))
        ) as best
    from entries
)
select
    file_id,
    case
        when idrival is not null then 'mapping'
        when is_zip then 'zip'
        when best is null then 'unmatched'
        when folder is not null then if(best[2] = 'mapteka', 'feed', 'unusable')
        when best[2] in (
            'iacsv', 'eprica', 'april_krdcsv', 'sklit_client', 'unico', 'iaprotek', 'katrenvrn',
            'april_krd', 'april', 'yugfarm', 'manuscript', 'medlineklg', 'iafivemin', 'iametr',
            'pharmmarket', 'top1000', 'farmnet', 'fefivemin'
        ) then 'feed'
        else 'unusable'
    end as status,
    idrival,
    if(status in ('feed', 'unusable'), best[1], null) as mask,
    if(status in ('feed', 'unusable'), best[2], null) as layout
from matched
