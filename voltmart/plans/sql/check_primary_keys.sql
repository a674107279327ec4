SELECT * FROM (VALUES
  ('EVClean', 'CleanID', CAST(0 AS BIGINT), CAST(0 AS BIGINT)),
  ('dimVehicle', 'VehicleKey', 0, 0),
  ('dimLocation', 'LocationKey', 0, 0),
  ('dimEVType', 'EVTypeKey', 0, 0),
  ('dimCAFV', 'CAFVKey', 0, 0),
  ('dimUtility', 'UtilityKey', 0, 0),
  ('dimDate', 'DateKey', 0, 0),
  ('factEVRegistration', 'EVFactKey', 0, 0)
) AS t(TableName, KeyColumn, NullKeys, DuplicateKeys)
