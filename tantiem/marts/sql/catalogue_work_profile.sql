-- uses: feed_work_map
SELECT workkey,
    bool_or(kind = 'header') AS has_header,
    max(label) FILTER (kind = 'header') AS main_title,
    list_sort(list_distinct(list(if(kind = 'title', label, NULL)))) AS titles,
    list_sort(list_distinct(list(if(kind = 'artist', label, NULL)))) AS artists,
    list_sort(list_distinct(ARRAY(
        SELECT n.label FROM catalogue_records s JOIN catalogue_records n USING (ipnamekey)
        WHERE s.kind = 'work_share' AND n.kind = 'holder_name' AND s.workkey = c.workkey))) AS owner_names,
    list_sort(list_distinct(ARRAY(SELECT reference FROM feed_work_map m WHERE m.workkey = c.workkey))) AS feed_ids,
    count(DISTINCT ipbasekey) FILTER (kind = 'work_share') AS owners,
    coalesce(sum(shareprc) FILTER (kind = 'work_share'), 0) AS share_total
FROM catalogue_records c
WHERE workkey IS NOT NULL AND kind IN ('header', 'title', 'artist', 'work_share', 'reference')
GROUP BY workkey
