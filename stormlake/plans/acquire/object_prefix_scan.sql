SELECT object_key, string_split(object_key, '/')[-1] AS base_name,
    ends_with(object_key, '.nc') AS is_netcdf, make_timestamp(epoch_us(modified_at)) AS modified_at, length
FROM bucket_objects
WHERE starts_with(object_key, 'IMG-L2-CMIPF/2023/24')
