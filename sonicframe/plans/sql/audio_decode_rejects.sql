-- Walk every file's RIFF chunks; list the files that do not decode with the first reason that applies.
WITH RECURSIVE f AS (
  SELECT substr(path, 25) AS relative_path, regexp_extract(path, '[^/]*$') AS file, length,
         content AS c, octet_length(content) AS n
  FROM audio_files
), w(relative_path, pos, has_fmt, afmt, ch, sr, bits, state, data_len) AS (
  SELECT relative_path, 13, false, NULL::UBIGINT, NULL::UBIGINT, NULL::UBIGINT, NULL::UBIGINT,
    CASE WHEN n = 0 THEN 'empty'
         WHEN n < 12 THEN 'not_riff'
         WHEN c[1:4] <> 'RIFF'::BLOB OR c[9:12] <> 'WAVE'::BLOB THEN 'not_riff'
         ELSE 'walk' END,
    NULL::UBIGINT
  FROM f
  UNION ALL
  SELECT w.relative_path, z.next_pos, z.has_fmt, z.afmt, z.ch, z.sr, z.bits, z.state, z.data_len
  FROM w JOIN f USING (relative_path),
  LATERAL (
    SELECT
      CASE WHEN w.pos + 7 > f.n THEN 'truncated'
           WHEN f.c[w.pos:w.pos + 3] = 'fmt '::BLOB THEN
             CASE WHEN ('0x' || hex(f.c[w.pos + 4+3:w.pos + 4+3]) || hex(f.c[w.pos + 4+2:w.pos + 4+2]) || hex(f.c[w.pos + 4+1:w.pos + 4+1]) || hex(f.c[w.pos + 4:w.pos + 4]))::UBIGINT < 16 OR w.pos + 7 + ('0x' || hex(f.c[w.pos + 4+3:w.pos + 4+3]) || hex(f.c[w.pos + 4+2:w.pos + 4+2]) || hex(f.c[w.pos + 4+1:w.pos + 4+1]) || hex(f.c[w.pos + 4:w.pos + 4]))::UBIGINT > f.n THEN 'truncated' ELSE 'walk' END
           WHEN f.c[w.pos:w.pos + 3] = 'data'::BLOB THEN
             CASE WHEN NOT w.has_fmt OR w.pos + 7 + ('0x' || hex(f.c[w.pos + 4+3:w.pos + 4+3]) || hex(f.c[w.pos + 4+2:w.pos + 4+2]) || hex(f.c[w.pos + 4+1:w.pos + 4+1]) || hex(f.c[w.pos + 4:w.pos + 4]))::UBIGINT > f.n THEN 'truncated'
                  WHEN NOT ((w.afmt = 1 AND w.bits IN (8, 16)) OR (w.afmt = 3 AND w.bits = 32)) OR w.ch NOT IN (1, 2)
                    THEN 'unsupported_format'
                  ELSE 'ok' END
           ELSE 'walk' END AS state,
      CASE WHEN w.pos + 7 <= f.n THEN ('0x' || hex(f.c[w.pos + 4+3:w.pos + 4+3]) || hex(f.c[w.pos + 4+2:w.pos + 4+2]) || hex(f.c[w.pos + 4+1:w.pos + 4+1]) || hex(f.c[w.pos + 4:w.pos + 4]))::UBIGINT END AS size
  ) s,
  LATERAL (
    SELECT
      s.state,
      CASE WHEN s.state = 'walk' THEN w.pos + 8 + s.size + (s.size % 2) ELSE w.pos END AS next_pos,
      w.has_fmt OR (s.state = 'walk' AND f.c[w.pos:w.pos + 3] = 'fmt '::BLOB) AS has_fmt,
      CASE WHEN s.state = 'walk' AND f.c[w.pos:w.pos + 3] = 'fmt '::BLOB THEN ('0x' || hex(f.c[w.pos + 8+1:w.pos + 8+1]) || hex(f.c[w.pos + 8:w.pos + 8]))::UBIGINT ELSE w.afmt END AS afmt,
      CASE WHEN s.state = 'walk' AND f.c[w.pos:w.pos + 3] = 'fmt '::BLOB THEN ('0x' || hex(f.c[w.pos + 10+1:w.pos + 10+1]) || hex(f.c[w.pos + 10:w.pos + 10]))::UBIGINT ELSE w.ch END AS ch,
      CASE WHEN s.state = 'walk' AND f.c[w.pos:w.pos + 3] = 'fmt '::BLOB THEN ('0x' || hex(f.c[w.pos + 12+3:w.pos + 12+3]) || hex(f.c[w.pos + 12+2:w.pos + 12+2]) || hex(f.c[w.pos + 12+1:w.pos + 12+1]) || hex(f.c[w.pos + 12:w.pos + 12]))::UBIGINT ELSE w.sr END AS sr,
      CASE WHEN s.state = 'walk' AND f.c[w.pos:w.pos + 3] = 'fmt '::BLOB THEN ('0x' || hex(f.c[w.pos + 22+1:w.pos + 22+1]) || hex(f.c[w.pos + 22:w.pos + 22]))::UBIGINT ELSE w.bits END AS bits,
      CASE WHEN s.state = 'ok' THEN s.size END AS data_len
  ) z
  WHERE w.state = 'walk'
), outcome AS (
  SELECT f.relative_path, f.file, f.length, w.state, w.sr, w.ch, w.bits, w.data_len
  FROM w JOIN f USING (relative_path) WHERE w.state <> 'walk'
)
SELECT relative_path, file, length, state AS reason FROM outcome WHERE state <> 'ok'
