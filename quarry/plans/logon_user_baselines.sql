-- Per-account mean and sample deviation of four measures, nulls read as 0.
SELECT DstDomain, DstUser, count(*)::BIGINT AS n_rows,
       avg(coalesce(FailedLogons, 0)::DOUBLE) AS FailedLogons_mean,
       stddev_samp(coalesce(FailedLogons, 0)::DOUBLE) AS FailedLogons_std,
       avg(coalesce(SuccessfulLogons, 0)::DOUBLE) AS SuccessfulLogons_mean,
       stddev_samp(coalesce(SuccessfulLogons, 0)::DOUBLE) AS SuccessfulLogons_std,
       avg(coalesce(ComputersSuccessfulAccess, 0)::DOUBLE) AS ComputersSuccessfulAccess_mean,
       stddev_samp(coalesce(ComputersSuccessfulAccess, 0)::DOUBLE) AS ComputersSuccessfulAccess_std,
       avg(coalesce(SrcIpSuccessfulAccess, 0)::DOUBLE) AS SrcIpSuccessfulAccess_mean,
       stddev_samp(coalesce(SrcIpSuccessfulAccess, 0)::DOUBLE) AS SrcIpSuccessfulAccess_std
FROM logon_daily
WHERE DstDomain IS NOT NULL AND DstUser IS NOT NULL
GROUP BY DstDomain, DstUser
