-- One document per file (smallest _id) with document and distinct-extraction counts.
WITH g AS (
  SELECT file, min(_id) AS _id, count(*) AS n_docs,
         count(DISTINCT {'m': mfcc, 's': spectral_centroid, 'z': zero_crossing_rate}) AS n_versions
  FROM feature_docs GROUP BY file
)
SELECT g.file, g._id, g.n_docs, g.n_versions, d.mfcc, d.spectral_centroid, d.zero_crossing_rate
FROM g JOIN feature_docs d ON d._id = g._id
